"""Test text statistics against SQL, robust fits against NumPy, and filtering against held-out labels."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from loadstone.llm.jobs import TEXT_STATISTICS_SQL, quality_verdicts
from loadstone.llm.quality import filter_quality, judge_quality
from loadstone.llm.robust import (
    chi_square_quantile,
    chi_square_cdf,
    fit_groups,
    squared_mahalanobis_distance,
)
from loadstone.llm.text_statistics import STATISTICS
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    generate_random_text,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(1 - 1e-6, 2) == pytest.approx(
        -2 * np.log(1e-6), abs=1e-5
    )


def test_robust_fits_match_exact_concentration_steps_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.9], [0.9, 1]], 1600)
    # Add multivariate outliers: each coordinate is in range, but the combination is anomalous.
    points = np.concatenate([inliers, rng.normal([3, -4], 0.1, (400, 2))])
    rows = [(group, *(point * group)) for group in (1, 3) for point in points]
    vectors_df = create_local_dataframe(spark, rows, "group long, x0 double, x1 double")
    fits_df = fit_groups(vectors_df, [0.01, 0.01], tolerance=1e-4)

    support = inliers
    for _ in range(50):
        centred = points - support.mean(axis=0)
        expected = np.einsum(
            "ij,ij->i", centred @ np.linalg.inv(np.cov(support.T, bias=True)), centred
        )
        support = points[np.argsort(expected)[:1500]]
    expected *= chi_square_cdf(chi_square_quantile(0.75, 2), 4) / 0.75
    scored_df = (
        vectors_df.join(fits_df, "group")
        .orderBy("group", "x0")
        .select(squared_mahalanobis_distance(2))
    )
    for actual in np.reshape(scored_df.collect(), (2, -1)):
        assert np.sqrt(actual) == pytest.approx(
            np.sqrt(expected[np.argsort(points[:, 0])]), rel=0.03, abs=0.05
        )
    assert expected[1600:].min() > expected[:1600].max()


def test_statistics_match_sql_and_verdicts_match_labels(spark, medium_tables):
    verdicts_df = quality_verdicts(spark, medium_tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        assert to_multiset(verdicts_df.drop("kept", "distance")) == to_multiset(
            connection.sql(TEXT_STATISTICS_SQL).fetchall()
        )
    predictions = dict(
        verdicts_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    for quality in (0, 1):
        labelled_ids = [
            doc_id
            for doc_id, label in stored(medium_tables, "labels", "doc_id", "quality")
            if label == quality and doc_id in predictions
        ]
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in labelled_ids]) >= 0.98
        )


def test_fits_per_group_with_language_fallback_for_small_groups(any_spark):
    rng = random.Random(3)

    def generate_tabular_text() -> str:
        return generate_random_text(rng, 100).replace(" ", " | ")

    rows = [(n, generate_random_text(rng, 200), "en", "web") for n in range(60)] + [
        (60 + n, generate_tabular_text(), "en", None) for n in range(40)
    ]
    rows += [
        (100 + n, generate_random_text(rng, 200), None, f"site{n}") for n in range(40)
    ]
    rows += [
        (-1, generate_tabular_text(), "en", "web"),
        (-2, generate_random_text(rng, 200), "en", None),
        (-3, generate_tabular_text(), None, "alone"),
    ]
    retained_rows = filter_quality(documents(any_spark, rows)).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(140))


def test_edge_case_statistics_match_hand_computed_values(spark):
    valid_text = generate_random_text(random.Random(4), 80)
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\n\t": (0, 0, 0, 0, 0),
        "a b": (2, 2, 0, 0, 0),
        "x y z\n\nx y z\n\n<😀 #>\x0bend": (8, 14, 3, 1, 6),
        "la " * 200_000: (200_000, 400_000, 0, 0, 200_000),
        valid_text: (80, len(valid_text) - 79, 0, 0, 0),
    }
    rows = [(None, text, None, None) for text in [*expected, valid_text]]
    scored_rows = judge_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in STATISTICS) == expected[row.text]
        assert (
            row.kept
            == (row.text == valid_text)
            == (not row.base_failed)
            == (row.distance is not None)
        )
        assert conflicting_columns_unchanged(row, ["kept"])


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, [])).isEmpty()
