"""Tests for spelling correction. The misspellings are synthetic."""

import random

import pytest

from tests.building import feed, lists, rows, sale
from tillhouse.functions.text import WHITE_SPACE
from tillhouse.operators import spelling
from tillhouse.operators.orders import explode_order_entries
from tillhouse.operators.spelling import Menu


@pytest.fixture(scope="module")
def menu(spark):
    return Menu.of(lists(spark)["menu_list"])


def orders(spark, *texts):
    return feed(spark, *(sale(i, order_items=text) for i, text in enumerate(texts)))


def corrected(sales, menu, **options):
    result = spelling.correct_orders(sales, menu, **options).orderBy("feed_seq")
    return [
        (row.order_items_clean, row.order_items_typo_fixed) for row in result.collect()
    ]


def test_corrects_typos_in_place_and_only_normalizes_other_entries(spark, menu):
    cases = {
        "rde stew(x2), fizz, ifzz": ("red stew(x2), fizz, fizz", True),
        " SESAME BUN (X03),fizz(x1), fizz(x0)": ("sesame bun(x3), fizz, fizz", False),
        "Lobster Thermidor(x2)": ("lobster thermidor(x2)", False),
        "corn fake": ("corn cake", True),
        "acai cup": ("açaí cup", True),
        " , ": ("", False),
        None: ("", False),
    }
    assert corrected(orders(spark, *cases), menu) == list(cases.values())


def test_correction_and_loader_parse_entries_identically(spark):
    rng = random.Random(6)
    tokens = [
        *"aZİΣ🎂(xX)07,,",
        "(x2)",
        "(X0)",
        "(x1234567890)",
        "\x1f",
        "\u200b",
        *WHITE_SPACE[::4],
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    sales = orders(spark, *texts)
    parsed = explode_order_entries(sales, "order_items", ["feed_seq"])
    parsed = parsed.selectExpr(
        "feed_seq", "entry_pos", "lower(item_name) AS name", "quantity"
    )
    expected = [[] for _ in texts]
    for feed_seq, _, name, quantity in rows(parsed):
        expected[feed_seq].append(f"{name}(x{quantity})" if quantity > 1 else name)
    assert corrected(sales, Menu(())) == [
        (", ".join(entries), False) for entries in expected
    ]


def test_cutoff_is_inclusive_and_configurable(spark, menu):
    assert corrected(orders(spark, "ifzz"), menu, cutoff=75) == [("fizz", True)]
    assert corrected(orders(spark, "ifzz"), menu, cutoff=75.01) == [("ifzz", False)]


def test_corrects_last_entry_of_very_long_order(spark, menu):
    [(text, typo_fixed)] = corrected(orders(spark, "fizz, " * 5000 + "rde stew"), menu)
    assert (text, typo_fixed) == ("fizz, " * 5000 + "red stew", True)


def test_empty_menu_produces_no_corrections(spark):
    sales = orders(spark, "Fizz")
    empty_menu = Menu(())
    assert corrected(sales, empty_menu, cutoff=0) == [("fizz", False)]
    assert rows(spelling.build_spelling_dictionary(sales, empty_menu)) == [
        ("fizz", 1, None, 0.0, False, "fizz", False)
    ]
    assert rows(spelling.build_correction_audit(sales, empty_menu, [])) == [
        (1, "Fizz", "fizz", False, 0.0)
    ]
    assert spelling.score_candidates(sales, empty_menu).collect() == []


def test_candidate_score_ties_are_broken_by_menu_order(spark, menu):
    scores = spelling.score_candidates(orders(spark, "corn fake", "fizz"), menu)
    ranking = rows(scores, "candidate_rank", "menu_item", "score")
    assert ranking[:2] == [(1, "corn cake", 88.9), (2, "corn bake", 88.9)]
    assert len(ranking) == len(menu.dishes)


def test_cutoff_sweep_counts_each_order_once(spark, menu):
    sales = orders(spark, "ifzz, ifzz, rde stew", "ifzz", "fizz")
    sweep = spelling.sweep_cutoffs(sales, menu, [75, 85])
    assert rows(sweep) == [(75, 4, 0, 2, 0, 2), (85, 1, 3, 1, 1, 1)]


def test_menu_raises_when_distinct_dishes_exceed_limit(spark):
    menu_df = spark.range(30_000).selectExpr(
        "id AS menu_pos", "string(id % 4) AS item_name"
    )
    assert Menu.of(menu_df, max_dishes=4).dishes == ("0", "1", "2", "3")
    with pytest.raises(ValueError, match="more than 3"):
        Menu.of(menu_df, max_dishes=3)
