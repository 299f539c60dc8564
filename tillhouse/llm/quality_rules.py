"""Threshold-based text quality filters, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline_outer,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.rows import (
    WORD_PATTERN,
    prefix_input_columns,
    restore_input_columns,
    text_or_empty,
)

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with on as by be this are at from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par au sur pas avec
    de la que el en y los se del las un por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires ``count``, or the ratio ``count / per``, to be between ``low`` and ``high``.

    ``count`` and ``per`` name fields of ``text_metrics``. Bounds are inclusive and compared
    exactly. Texts with fewer than ``min_words`` words pass, since their ratios are unreliable.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0

    def is_broken(self) -> Column:
        def compare_to(bound: float) -> Column:
            ratio = Fraction(str(bound)).limit_denominator(10**6)
            base = col(self.per) if self.per else lit(1)
            return col(self.count) * ratio.denominator - base * ratio.numerator

        below_min = lit(False) if self.low is None else compare_to(self.low) < 0
        above_max = lit(False) if self.high is None else compare_to(self.high) > 0
        return (col("n_words") >= self.min_words) & (below_min | above_max)


# Minimum quality requirements for any text, regardless of language or content type.
BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.2),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.02, min_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, min_words=50
    ),
    QualityRule(
        "cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.5, min_words=50
    ),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_metrics`` counts, failed rule names (``broken_rules``) and a ``kept`` flag.

    Rows are evaluated independently without a shuffle, so ids and duplicates have no effect. Null
    or empty texts have all-zero counts and fail as too short. Thresholds are inclusive.
    """
    evaluated = _apply_rules(documents, rules, stop_words)
    return restore_input_columns(
        evaluated, *evaluated.columns[len(documents.columns) :]
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only the input columns."""
    return restore_input_columns(
        _apply_rules(documents, rules, stop_words).filter("kept")
    )


def text_metrics(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of counts for a non-null text. Runs in O(n log n) in the text length.

    ``word_chars`` counts code points. Lines are split on line feeds and must contain a word.
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by any 5-gram that occurs more than once.
    """

    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _n_repeat_words(words),
            "n_stop_words": _count_where(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_where(
                lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_where(
                lines, lambda line: right(line, lit(8)).rlike(r"(\.\.\.|…)\s*\z")
            ),
        }
        return struct(
            *alias_columns(
                **{name: count.cast("long") for name, count in metrics.items()}
            )
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return zip_with(array(all_words), array(all_lines), compute_metrics)[0]


def _apply_rules(
    documents: DataFrame, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> DataFrame:
    df = prefix_input_columns(
        documents, measures=text_metrics(text_or_empty(), stop_words)
    )
    # inline_outer prevents Spark from recomputing the metrics for each rule in a filter.
    df = df.select("*", inline_outer(array("measures"))).drop("measures")
    violations = [when(rule.is_broken(), rule.name) for rule in rules]
    df = df.withColumn(
        "broken_rules", array_compact(array(*violations).cast("array<string>"))
    )
    return df.withColumn("kept", size("broken_rules") == 0)


def _n_repeat_words(words: Column) -> Column:
    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), size(sorted_ngrams) - 1),
            lambda i: sorted_ngrams[i]["words"] == sorted_ngrams[i - 1]["words"],
        )
        pairs = transform(
            duplicate_indices,
            lambda i: array(sorted_ngrams[i - 1]["at"], sorted_ngrams[i]["at"]),
        )
        return sort_array(flatten(pairs))

    def count_covered_words(starts: Column) -> Column:
        return aggregate(
            sequence(lit(1), size(starts) - 1),
            lit(REPEAT_WINDOW),
            lambda acc, i: acc + least(starts[i] - starts[i - 1], lit(REPEAT_WINDOW)),
        )

    def count_repeat_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(*alias_columns(words=ngram, at=i))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            _let(_let(sort_array(indexed), find_repeat_starts), count_covered_words),
        )

    ngrams = transform(
        sequence(lit(1), size(words) - (REPEAT_WINDOW - 1)),
        lambda pos: concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW)),
    )
    return coalesce(
        when(size(words) > REPEAT_WINDOW, _let(ngrams, count_repeat_words)), lit(0)
    )


def _count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), body)[0]
