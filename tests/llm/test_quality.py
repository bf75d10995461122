import re
from collections import Counter

import numpy as np
import pytest

from playmart.llm.jobs import quality_verdicts
from playmart.llm.quality import drop_low_quality, score_quality
from playmart.llm.robust_covariance import consistency_factor, fit_cohorts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_consistency_factor_corrects_truncated_normal_variance():
    points = np.random.default_rng(0).normal(size=(200_000, 3))
    central_points = points[np.argsort(np.square(points).sum(axis=1))[:120_000]]
    assert central_points.var() * consistency_factor(0.6, 3) == pytest.approx(
        1, abs=0.02
    )


@pytest.mark.usefixtures("as_if_large")
def test_robust_covariance_resists_outlier_masking(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.95], [0.95, 1]], 1500)
    outliers = rng.normal([2.5, 0.5], 0.2, (500, 2))
    points = np.vstack([inliers, outliers])
    rows = [
        (cohort, point)
        for cohort, shift in (("a", 0), ("b", -3))
        for point in (points + shift).tolist()
    ]
    models = fit_cohorts(
        make_df(spark, rows, "cohort string, vector array<double>"), [0.01, 0.01], 0.6
    ).collect()
    for model, shift in zip(sorted(models), (0, -3), strict=True):
        whitening = np.zeros((2, 2))
        whitening[np.tril_indices(2)] = model.whitening
        distances = np.linalg.norm(
            (points + shift - model.center) @ whitening.T, axis=1
        )
        assert model.center == pytest.approx([1 + shift, 2 + shift], abs=0.15)
        assert distances[:1500].max() < distances[1500:].min()
    empirical_whitened = (points - points.mean(axis=0)) @ np.linalg.inv(
        np.linalg.cholesky(np.cov(points.T))
    ).T
    assert np.linalg.norm(empirical_whitened[1500:], axis=1).max() < 3


def test_scores_documents_by_source_with_language_fallback(spark):
    rows = [(doc_id, generate_text(doc_id, 120), "en", "blog") for doc_id in range(200)]
    rows += [
        (doc_id, generate_text(doc_id, 120).upper(), "en", None)
        for doc_id in range(200, 260)
    ]
    outliers = [
        (300, generate_text(300, 120).upper(), "en", "blog"),
        (301, generate_text(301, 120), "en", None),
        (302, generate_text(302, 120).replace(" ", "### "), "en", "tiny"),
        (303, generate_text(303, 120).replace(" ", " | "), None, "tiny"),
    ]
    rows += [
        (310, generate_text(310, 120), "en", "tiny"),
        (311, generate_text(311, 9000), None, "tiny"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows + outliers, SOURCE_DOCUMENT_SCHEMA)
    )
    filtered_df = drop_low_quality(docs_df)
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), rows)
    assert filtered_df.columns == docs_df.columns
    assert_passed_through(filtered_df)


def test_edge_cases_use_base_rules_when_cohort_is_too_small_to_fit(spark):
    scored_df = score_quality(
        with_conflicting_columns(
            make_df(
                spark,
                [(*row, None, None) for row in EDGE_CASE_ROWS],
                SOURCE_DOCUMENT_SCHEMA,
            )
        )
    )
    expected = [reference_statistics(*row) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS, "kept", "distance"),
        [(*row, not row[-1], None) for row in expected],
    )


def test_identical_documents_yield_nonsingular_covariance(spark):
    scored_rows = score_quality(
        make_df(
            spark,
            [(1, generate_text(1, 80), "en", "blog")] * 60,
            SOURCE_DOCUMENT_SCHEMA,
        )
    ).collect()
    assert len(scored_rows) == 60 and all(
        row.kept and row.distance < 0.1 for row in scored_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_df(spark, [], SOURCE_DOCUMENT_SCHEMA)).collect() == []


def test_job_agrees_with_held_out_labels(spark, large_dir):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, large_dir).collect()
    }
    for doc_id, text in read_table_rows(large_dir, "documents", "doc_id", "text")[::20]:
        assert results_by_id[doc_id][: len(BASE_COLUMNS)] == reference_statistics(
            doc_id, text
        )
    labels = read_table_rows(large_dir, "labels", "doc_id", "quality")
    labeled_predictions = [
        (results_by_id[doc_id].kept, label)
        for doc_id, label in labels
        if not results_by_id[doc_id].base_failed
    ]
    assert (
        np.mean([prediction for prediction, label in labeled_predictions if label])
        > 0.99
    )
    assert (
        np.mean([prediction for prediction, label in labeled_predictions if not label])
        < 0.05
    )
