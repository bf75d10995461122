"""Filter out documents whose text statistics are outliers for their language and source.

Two heuristic rules first remove texts that are too short or too repetitive to score. The remaining statistics
are transformed to be approximately normal, a robust model is fitted per language and source, and a document
is rejected if its Mahalanobis distance from that model exceeds a threshold.
"""

import string
from collections import Counter
from itertools import compress, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
)

from playmart.llm.frames import utf8
from playmart.llm.robust_covariance import fit_cohorts, squared_distance
from playmart.llm.tasks import row_by_row, with_computed_columns
from playmart.operators.joins import skew_join
from playmart.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Text statistics are heavy-tailed, so the threshold is set well beyond the usual normal quantiles.
MAX_DISTANCE = 8.0

# Fraction of a cohort used to fit its model. The fit is robust even if all remaining documents are outliers.
SUPPORT_FRACTION = 0.6

MIN_COHORT_SIZE = 50

# Maps each feature expression to its standard deviation floor, below which differences are noise.
_FEATURE_STD_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.03,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    repeated = {
        trigram for trigram, frequency in Counter(trigrams).items() if frequency > 1
    }
    starts = compress(count(), map(repeated.__contains__, trigrams)) if repeated else ()
    return len({start + offset for start in starts for offset in range(3)})


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = text.translate(None, _SPACES_AND_CONTINUATIONS)
    n_symbols, n_capitals, n_non_letters = (
        len(chars) - len(chars.translate(None, char_class))
        for char_class in (SYMBOLS, _CAPITALS, _NON_LETTERS)
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(chars),
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_capitals,
        n_non_letters,
    )


def _cohort_key(*columns: str) -> Column:
    return to_json(struct(lit(len(columns)).alias("depth"), *columns))


def _fit_cohort_models(
    scorable_df: DataFrame, support_fraction: float, min_cohort_size: int
) -> DataFrame:
    """Return a model for each ``origin``, fitted on its most specific cohort with enough documents."""
    counts_df = materialize(
        scorable_df.groupBy("origin").agg(F.count("*").alias("n")), "origins"
    )
    candidates_df = counts_df.select(
        "origin", "n", posexplode("origin").alias("width", "cohort")
    )
    eligible_df = (
        candidates_df.groupBy("cohort")
        .agg(F.sum("n").alias("size"))
        .filter(col("size") >= min_cohort_size)
    )
    selected_df = (
        skew_join(candidates_df, eligible_df, ["cohort"])
        .groupBy("origin")
        .agg(min_by("cohort", "width").alias("cohort"))
    )
    selected_df = materialize(selected_df, "cohorts")
    members_df = scorable_df.select(
        "member", explode("origin").alias("cohort"), "vector"
    )
    members_df = materialize(
        skew_join(
            members_df, selected_df.select("cohort").distinct(), ["cohort"], "left_semi"
        ),
        "members",
    )
    models_df = fit_cohorts(
        members_df, list(_FEATURE_STD_FLOORS.values()), support_fraction
    )
    return materialize(
        skew_join(selected_df, models_df, ["cohort"]).drop("cohort"), "fitted"
    )


def _score_documents(
    docs_df: DataFrame,
    passthrough_cols: str,
    max_distance: float,
    support_fraction: float,
    min_cohort_size: int,
) -> DataFrame:
    """Compute text statistics and score each document, preserving ``passthrough_cols`` in the ``row`` struct."""
    cohort_keys = array(
        _cohort_key("lang", "source"), _cohort_key("lang"), _cohort_key()
    )
    input_df = docs_df.select(
        struct(passthrough_cols).alias("row"), cohort_keys.alias("origin"), "text"
    )
    stats_df = with_computed_columns(
        input_df,
        [utf8()],
        row_by_row(_compute_text_stats),
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    fails_heuristics = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    stats_df = stats_df.drop("text").withColumns(
        {"base_failed": fails_heuristics, "member": monotonically_increasing_id()}
    )
    stats_df = materialize(stats_df, "statistics")
    is_scorable = ~col("base_failed") & (col("word_chars") > 0)
    stats_df = stats_df.withColumn(
        "vector", when(is_scorable, array(*map(expr, _FEATURE_STD_FLOORS)))
    )

    models_df = _fit_cohort_models(
        stats_df.filter(is_scorable), support_fraction, min_cohort_size
    )
    scored_df = skew_join(stats_df, models_df, ["origin"], "left", salted_by=["member"])
    scored_df = scored_df.withColumn(
        "distance", sqrt(squared_distance(len(_FEATURE_STD_FLOORS)))
    )
    passes_filter = is_scorable & coalesce(col("distance") <= max_distance, lit(True))
    return scored_df.select(
        "row", *STATISTICS, "base_failed", "distance", passes_filter.alias("kept")
    )


def score_quality(
    docs_df: DataFrame,
    max_distance: float = MAX_DISTANCE,
    support_fraction: float = SUPPORT_FRACTION,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` columns, ``base_failed``, ``distance`` and a ``kept`` flag for each row.

    The input also needs ``lang`` and ``source`` columns, where null is a regular grouping value. A language/source
    cohort with fewer than ``min_cohort_size`` scorable documents falls back to the language-level model, then to
    the corpus-level model. If the corpus is also too small, distances are null and only the heuristic rules apply.

    Null or empty text has no words and is rejected. Long text is not truncated. Duplicate rows are each counted and
    get the same result. Ids may be null, other columns are ignored, and empty input yields empty output.
    """
    return (
        _score_documents(
            docs_df, "doc_id", max_distance, support_fraction, min_cohort_size
        )
        .select("row.doc_id", "*")
        .drop("row")
    )


def drop_low_quality(
    docs_df: DataFrame,
    max_distance: float = MAX_DISTANCE,
    support_fraction: float = SUPPORT_FRACTION,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with all their original columns.

    Texts are materialized with their statistics and joined only to the models, so they are not shuffled as long
    as the models are small enough to broadcast.
    """
    return (
        _score_documents(docs_df, "*", max_distance, support_fraction, min_cohort_size)
        .filter("kept")
        .select("row.*")
    )
