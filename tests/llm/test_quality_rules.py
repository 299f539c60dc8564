import random

from pyspark.sql.functions import lit

from tests.llm.brute_force import text_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_sorted,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    table,
)
from tillhouse.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a ", "b\n", "# ", "\n"], k=n)) for n in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        "x " * 50_000,
        generate_prose(1, 100_000) + " " + generate_prose(1, 7),
    ]
    actual = collect_by_id(evaluate_quality(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = text_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_each_rule_rejects_only_its_target_case(spark):
    lines = [generate_prose(n, 12) for n in range(10)]
    cases = {
        "too_short": generate_prose(1, 9),
        "repeated_phrases": f"{generate_prose(1, 5)} {generate_prose(2, 39)} {generate_prose(1, 5)}",
        "word_length": " ".join(word * 5 for word in generate_prose(1, 20).split()),
        "symbols": generate_prose(1, 40).replace(" ", "$ "),
        "stop_words": " ".join(f"item{n}" for n in range(60)),
        "repeated_lines": generate_prose(1, 60) + "\nMenu" * 4,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    actual = collect_by_id(
        evaluate_quality(make_documents_df(spark, list(cases.values())))
    )
    assert [actual[i].broken_rules for i in range(len(cases))] == [
        [name] for name in cases
    ]
    assert not any(row.kept for row in actual.values())


def test_keeps_clean_texts_and_texts_at_threshold(spark):
    texts = [
        generate_prose(1, 10),
        f"{generate_prose(1, 5)} {generate_prose(2, 40)} {generate_prose(1, 5)}",
        generate_prose(3, 50_000),
        generate_prose(4, 80)
        .replace("the", "Für")
        .replace("of", "der")
        .replace("and", "und"),
    ]
    assert drop_low_quality(make_documents_df(spark, texts)).count() == len(texts)


def test_supports_custom_rules(spark):
    rules = [QualityRule("chatty", "n_stop_words", per="n_lines", high=1.5)]
    documents = make_documents_df(spark, ["um um\nx", "Um um", None])
    evaluated_df = evaluate_quality(documents, rules, stop_words={"um"})
    assert collect_sorted(evaluated_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
    ]
    assert drop_low_quality(documents, []).count() == 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, generate_prose(1, 20)),
        (1, generate_prose(1, 20)),
        (None, generate_prose(2, 20)),
        (2, None),
        (3, ""),
    ]
    documents = table(spark, rows).withColumns({"kept": lit("own"), "n_words": lit(-1)})
    assert collect_sorted(drop_low_quality(documents), "doc_id", "kept", "n_words") == [
        (None, "own", -1),
        (1, "own", -1),
        (1, "own", -1),
    ]
    evaluated_rows = collect_sorted(evaluate_quality(documents), "n_words", "kept")
    assert evaluated_rows == [(0, False)] * 2 + [(20, True)] * 3
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_filter_computes_metrics_once_without_shuffle_or_python_udfs(spark):
    plan = get_executed_plan(
        drop_low_quality(spark.range(9).selectExpr("id doc_id", "string(id) text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("zip_with") == 1
