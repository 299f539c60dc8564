from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, timestamp_micros, when

from tillhouse.functions import text, times
from tillhouse.functions.numbers import percentage, rounded_ratio
from tillhouse.functions.similarity import build_menu_scorer, nearest_dishes
from tillhouse.operators.spelling import DEFAULT_CUTOFF


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def brute_force_similarity(left: str, right: str) -> float:
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_char == right_char
                else max(prev_row[i + 1], row[i])
            )
        prev_row = row
    return 200 * prev_row[-1] / max(len(left) + len(right), 1)


def test_order_text_is_split_into_trimmed_entries(spark):
    cases = {
        None: [],
        "": [],
        " ,\t, ": [],
        "a": ["a"],
        "　red  stew(x2) ,,\nfizz ": ["red  stew(x2)", "fizz"],
    }
    assert evaluate(spark, text.split_entries("x"), cases) == list(cases.values())


def test_trim_and_split_use_same_whitespace_characters(spark):
    chars = [chr(code) for code in range(1, 0x3100) if chr(code) != ","]
    blank_checks = array(text.is_blank("x"), text.count_entries("x") == 0)
    expected = [[char in text.WHITE_SPACE] * 2 for char in chars]
    assert evaluate(spark, blank_checks, chars) == expected


def test_quantity_is_parsed_only_from_suffix_after_item_name(spark):
    cases = {
        "fizz": ("fizz", 1),
        "Fizz (X2)": ("Fizz", 2),
        "fizz(x0)": ("fizz", 0),
        "fizz(x007)": ("fizz", 7),
        "fizz(x999999999)": ("fizz", 999_999_999),
        "fizz(x1234567890)": ("fizz(x1234567890)", 1),
        "a(x2)(x3)": ("a(x2)", 3),
        "a\nb\n(x2)": ("a\nb", 2),
        "(x2)": ("(x2)", 1),
        "a x2": ("a x2", 1),
        "a(x٢)": ("a(x٢)", 1),
    }
    parsed = struct(text.entry_name(col("x")), text.entry_quantity(col("x")))
    assert evaluate(spark, parsed, cases) == list(cases.values())


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    invalid = [
        "2026-02-30T12:00:00Z",
        "2026-06-17T24:00:00Z",
        "2026-06-17T12:00:00",
        "",
        None,
    ]
    parsed = evaluate(spark, times.parse_time("x"), ["2026-03-08T02:30:00Z", *invalid])
    assert parsed == [datetime(2026, 3, 8, 2, 30)] + [None] * len(invalid)


def test_time_arithmetic_ignores_session_timezone_dst(spark):
    start, end = (times.time_literal(datetime(2026, 3, 8, hour)) for hour in (1, 4))
    df = spark.range(1).select(
        times.seconds_between(start, end),
        times.week_start(start),
        times.instant_to_utc(timestamp_micros(times.epoch_micros(end))),
        times.time_literal(datetime(2026, 1, 1, tzinfo=timezone(timedelta(hours=1)))),
    )
    expected = (
        10_800,
        date(2026, 3, 2),
        datetime(2026, 3, 8, 4),
        datetime(2025, 12, 31, 23),
    )
    assert df.first() == expected


def test_rounded_ratio_matches_exact_arithmetic(spark):
    pairs = [(part, whole) for whole in (1, 3, 8, 40, 200) for part in range(45)]
    pairs += [(5 * 10**15 + 1, 10**18), (5 * 10**15, 10**18), (15 * 10**15 - 1, 10**18)]
    ratios = array(
        *(rounded_ratio("x.part", "x.whole", 2, half_up) for half_up in (False, True))
    )
    rounded = evaluate(spark, ratios, pairs, "struct<part:long,whole:long>")
    for (part, whole), actual in zip(pairs, rounded):
        exact = Fraction(100 * part, whole)
        assert actual == [round(exact) / 100, int(exact + Fraction(1, 2)) / 100]


def test_percentage_handles_decimals_and_zero_denominator(spark):
    pairs = [(Decimal("0.01"), Decimal("20.00")), (Decimal("0.03"), Decimal("20.00"))]
    pairs += [(Decimal(0), Decimal(0)), (Decimal(10**17), Decimal(3 * 10**17))]
    data_type = "struct<part:decimal(20,2),whole:decimal(20,2)>"
    assert evaluate(spark, percentage("x.part", "x.whole"), pairs, data_type) == [
        0.0,
        0.2,
        0.0,
        33.3,
    ]


@given(
    st.lists(st.text("abc é🎂", max_size=90), max_size=6),
    st.text("abcd é🎂", max_size=90),
)
def test_similarity_matches_brute_force_reference(menu, name):
    assert list(build_menu_scorer(menu)(name)) == [
        brute_force_similarity(name, dish) for dish in menu
    ]


@pytest.mark.parametrize(
    "typed, dish, score",
    [
        ("amlt", "malt", 75.0),
        ("pepper brtoh", "pepper broth", 91.7),
        ("tea", "fizz", 0.0),
    ],
)
def test_transposed_characters_have_high_similarity(typed, dish, score):
    assert round(build_menu_scorer([dish])(typed)[0], 1) == score


def test_default_cutoff_separates_typos_from_unknown_dishes():
    # (input name, nearest dish, similarity): typos first, then dishes that are not on the menu.
    cases = [
        ("ocke", "coke", 75.0),
        ("ckoe", "coke", 75.0),
        ("chickne wings", "chicken wings", 92.3),
        ("ofada irce", "ofada rice", 90.0),
        ("spaghetti carbonara", "plantain", 37.0),
        ("pizza", "chapman", 33.3),
        ("amala", "chapman", 50.0),
    ]
    scores = [build_menu_scorer([dish])(typed)[0] for typed, dish, _ in cases]
    assert [round(score, 1) for score in scores] == [score for _, _, score in cases]
    assert [score >= DEFAULT_CUTOFF for score in scores] == [True] * 4 + [False] * 3


def test_nearest_dishes_preserves_order_across_arrow_batches(spark):
    names = array(lit(None), when(col("id") % 2 == 0, "corn fake").otherwise("fiz"))
    sliced_names = F.slice(names, 1, (col("id") % 3).cast("int"))
    nearest = nearest_dishes(sliced_names, ["corn cake", "corn bake", "fizz"])
    for row_id, matches in (
        spark.range(25_000, numPartitions=1).select("id", nearest).collect()
    ):
        expected = [None, "fizz" if row_id % 2 else "corn cake"][: row_id % 3]
        assert [match and match.dish for match in matches] == expected
