"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source. No UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from loadstone.llm.frames import materialize, packed, text_or_empty, unpack_columns
from loadstone.llm.robust import (
    chi_square_quantile,
    fit_groups,
    squared_mahalanobis_distance,
)
from loadstone.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class Feature:
    """A SQL expression over the text statistics, with a noise floor for its standard deviation."""

    expression: str
    floor: float


# Log and square-root transforms make the count and rate distributions roughly symmetric.
FEATURES = (
    Feature("ln(n_words)", 0.5),
    Feature("ln(word_chars / n_words)", 0.05),
    Feature("sqrt(n_symbols / n_words)", 0.06),
    Feature("sqrt(n_dup_lines / n_words)", 0.05),
    Feature("sqrt(n_repeat_words / n_words)", 0.2),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality criteria for training documents.

    A document is rejected if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in repeated word trigrams. The rest are checked for outliers against their group's
    minimum covariance determinant (MCD) fit, estimated on the ``support`` fraction of the group. The
    distance threshold is set so that ``false_alarm_rate`` of normally distributed data would exceed it.
    A language and source pair with fewer than ``min_group`` documents falls back to the language-level
    fit, or to the corpus-level fit if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    false_alarm_rate: float = 1e-6
    min_group: int = 30
    features: tuple[Feature, ...] = FEATURES

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.false_alarm_rate < 1:
            raise ValueError(
                "min_words must be positive and false_alarm_rate between 0 and 1"
            )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute text statistics and ``base_failed, kept, distance`` from each row's ``text, lang, source``.

    The ``carry`` columns (all by default) come first in the output. ``distance`` is the Mahalanobis
    distance. It is null for rows that fail the fixed thresholds, which are excluded from fitting.

    Null text is treated as empty and rejected. A null language or source is treated as a distinct value.
    Duplicate rows all count and receive the same result. Texts are never truncated, and empty input
    produces empty output.
    """
    carry = docs.columns if carry is None else list(carry)
    return unpack_columns(
        _compute_quality_verdicts(docs, rules, carry),
        carry,
        [*STATISTICS, "base_failed", "kept", "distance"],
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with their original columns unchanged."""
    return unpack_columns(
        _compute_quality_verdicts(docs, rules, docs.columns).filter("kept"),
        docs.columns,
        [],
    )


def _compute_quality_verdicts(
    docs: DataFrame, rules: QualityRules, carry: Sequence[str]
) -> DataFrame:
    """Compute text statistics once, fit on a narrow projection, and join the fits back to score each row."""
    num_features = len(rules.features)
    reject_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    group_keys = [
        _group_id("lang", "source").alias("cell"),
        _group_id("lang").alias("language"),
    ]
    stats = docs.select(packed(carry), *group_keys, text_or_empty().alias("text"))
    stats = stats.select(
        "row", "cell", "language", inline(array(text_statistics(col("text"))))
    )
    metrics = materialize(stats).withColumn("base_failed", expr(reject_condition))
    feature_columns = {
        f"x{i}": when(~col("base_failed"), expr(f.expression))
        for i, f in enumerate(rules.features)
    }
    metrics = metrics.withColumns(feature_columns)

    eligible = metrics.filter("NOT base_failed")
    reference_groups = materialize(_assign_reference_groups(eligible, rules.min_group))
    vectors = eligible.select(
        *feature_columns,
        explode(array("cell", "language", _corpus_id())).alias("group"),
    )
    vectors = materialize(vectors.join(reference_groups, "group", "left_semi"))
    fits = fit_groups(
        vectors, [feature.floor for feature in rules.features], rules.support
    )

    max_distance = chi_square_quantile(1 - rules.false_alarm_rate, num_features) ** 0.5
    scored = metrics.join(
        materialize(reference_groups.join(fits, "group")), "cell", "left"
    )
    scored = scored.withColumn(
        "distance", F.round(sqrt(squared_mahalanobis_distance(num_features)), 6)
    )
    return scored.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def _assign_reference_groups(eligible: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``cell`` (language and source pair) to the most specific ``group`` with enough documents."""
    cell_counts = eligible.groupBy("cell", "language").count()
    language_counts = cell_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    group = when(col("count") >= min_group_size, col("cell"))
    group = group.when(col("in_language") >= min_group_size, col("language")).otherwise(
        _corpus_id()
    )
    return cell_counts.join(language_counts, "language").select(
        "cell", group.alias("group")
    )


def _group_id(*columns: str) -> Column:
    return xxhash64(to_json(struct(*columns), {"ignoreNullFields": "false"}))


def _corpus_id() -> Column:
    return lit(0).cast("long")
