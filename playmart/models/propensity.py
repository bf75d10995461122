"""Predict each user's churn and upgrade propensity for the two weeks after a cutoff date.

Training examples are point-in-time user snapshots from earlier dates whose labels were known by the cutoff.
A logistic regression is trained on those snapshots and then scores users as of the cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
)

from playmart.functions.events import (
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
)
from playmart.functions.nulls import all_present
from playmart.functions.times import utc_day
from playmart.schema import SOURCE_POSITION_FIELDS, LOG_EVENTS
from playmart.scratch import materialize
from playmart.sources.tables import read_table
from playmart.star.plays import filter_user_events

DEFAULT_CUTOFF = date(2025, 2, 24)
RECENT_DAYS = 28
HORIZON_DAYS = 14

# Days before the cutoff at which training snapshots are taken. Each must be >= HORIZON_DAYS to avoid label leakage.
TRAINING_LAGS = (14, 21, 28)

ACTIVITY_FEATURES = ("recent_plays", "recent_days", "idle_days", "usual_days")
CHURN_FEATURES = (*ACTIVITY_FEATURES, "is_paid")
UPGRADE_FEATURES = (*ACTIVITY_FEATURES, "upgrade_views", "recent_upgrade_views")


def _daily_activity(events: DataFrame) -> DataFrame:
    tier = when(all_present("level"), struct("ts", *SOURCE_POSITION_FIELDS, "level"))
    return (
        filter_user_events(events)
        .groupBy("user_id", utc_day(col("ts")).alias("day"))
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(col("page") == UPGRADE_PAGE).alias("views"),
            count_if(col("page") == SUBMIT_UPGRADE_PAGE).alias("submits"),
            F.max(tier).alias("last_tier"),
        )
    )


def build_user_profiles(events: DataFrame, cutoff: date) -> DataFrame:
    """Build each user's features and labels ``as_of`` the cutoff and each training date.

    Events are scanned once and aggregated to one row per user and day before being exploded by snapshot date.
    """
    snapshot_dates = [cutoff - timedelta(days=lag) for lag in (0, *TRAINING_LAGS)]
    days_ago = datediff("as_of", "day")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, RECENT_DAYS)
    in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    has_plays = col("plays") > 0

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    # Add a week to the tenure so that a new user with one active day is not treated as a daily listener.
    smoothed_tenure_days = greatest(F.max(days_ago), lit(0)) + 7
    profiles = (
        _daily_activity(events)
        .withColumn("as_of", explode(lit(snapshot_dates)))
        .groupBy("user_id", "as_of")
        .agg(
            sum_if("plays", is_recent).alias("recent_plays"),
            count_if(is_recent & has_plays).alias("recent_days"),
            least(F.min(when(is_past & has_plays, days_ago)), lit(RECENT_DAYS)).alias(
                "idle_days"
            ),
            (count_if(is_past & has_plays) * RECENT_DAYS / smoothed_tenure_days).alias(
                "usual_days"
            ),
            sum_if("views", is_past).alias("upgrade_views"),
            sum_if("views", is_recent).alias("recent_upgrade_views"),
            F.max(when(is_past, col("last_tier")))["level"].alias("level"),
            (sum_if("plays", in_horizon) == 0).alias("churned"),
            (sum_if("submits", in_horizon) > 0).alias("upgraded"),
        )
    )
    return materialize(
        profiles.withColumn("is_paid", col("level").eqNullSafe(PAID)), "profiles"
    )


def _predict(
    profiles: DataFrame, cutoff: date, label_column: str, feature_columns: Sequence[str]
) -> DataFrame:
    log_features = [log1p(col(name).cast("double")) for name in feature_columns]
    feature_vector = array_to_vector(array(*log_features))
    examples = profiles.withColumns(
        {"features": feature_vector, "label": col(label_column).cast("double")}
    )
    training_set = examples.filter(col("as_of") < cutoff)
    scoring_set = examples.filter(col("as_of") == cutoff)

    n_examples, n_positive = training_set.agg(
        count("*"), count_if(label_column)
    ).first()
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_set)
        # Score manually: the model references the session, which Spark 4.1 cannot serialize after an observed write.
        margin = model.intercept + sum(
            value * float(weight)
            for value, weight in zip(log_features, model.coefficients)
        )
        probability = 1 / (1 + exp(-margin))
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate for all users.
        probability = lit((n_positive + 1) / (n_examples + 2))
    return scoring_set.select(
        "user_id", "recent_plays", label_column, probability.alias("probability")
    )


def churn_risk(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each recent listener's probability of churning (no plays in the horizon) and the actual outcome."""
    listeners = build_user_profiles(events, cutoff).filter(col("recent_plays") > 0)
    return _predict(listeners, cutoff, "churned", CHURN_FEATURES)


def upgrade_chance(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the upgrade probability and actual outcome for each user last seen on the free tier."""
    free_users = build_user_profiles(events, cutoff).filter(col("level") == FREE)
    return _predict(free_users, cutoff, "upgraded", UPGRADE_FEATURES)


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which recent listeners will have no plays in the next two weeks."""
    return churn_risk(read_table(spark, data_dir, LOG_EVENTS), cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which free-tier users will upgrade in the next two weeks."""
    return upgrade_chance(read_table(spark, data_dir, LOG_EVENTS), cutoff)
