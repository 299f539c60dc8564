"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords ",
    "no break or\x1cunit\x85space splits a word",
    "naïve Größe 東京 🙂 é ΟΔΟΣ İ \x00 nul",
    "line one\r\n\r\nline one\r\n \nline one",
    "<s> </s> <|endoftext|> it's 1234.5 ...",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate pseudo-words mixed with English stop words. Different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 5 == 2
            else "".join(rng.choices(syllables, k=3))
        )
        for i in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new words."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any columns declared in ``extra_ddl``."""
    return spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id long, text string", extra_ddl]))
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
