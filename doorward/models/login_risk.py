"""Score login attempts for failure risk and successful logins for anomalies."""

from datetime import datetime
from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    log1p,
    nullif,
    regexp_replace,
    when,
    xxhash64,
)

from doorward.functions.log_events import is_failure, is_login
from doorward.functions.times import day_of, timestamp
from doorward.models.common import fit_risk_model, with_daily_history
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

_SOURCE_COLUMNS = {
    "email": "attempted_email",
    "address": "ip_address",
    "agent": "user_agent",
}
FAILURE_FEATURES = [
    f"{source}_{count}"
    for source in _SOURCE_COLUMNS
    for count in ("failures", "logins")
]

# Times of day within this many hours have similarity 1. Beyond that, it decays as a Gaussian of the same bandwidth.
_TIME_BANDWIDTH_HOURS = 1


def build_attempt_features(logs: DataFrame) -> DataFrame:
    """Build the features and `failed` label for each login attempt that has a timestamp.

    Features are log-scaled failure and login counts on earlier days for the email, IP address and user agent.
    To avoid label leakage, they exclude anything known only after the password check.
    """
    # Hashing keeps long user agents out of the shuffles and gives nulls a join key with its own history.
    attempts = materialize(
        logs.where((is_login() | is_failure()) & isnotnull("ts")).select(
            col("id").alias("log_id"),
            "ts",
            day_of("ts").alias("day"),
            is_failure().alias("failed"),
            *(
                xxhash64(column).alias(source)
                for source, column in _SOURCE_COLUMNS.items()
            ),
        )
    )
    features_df = attempts
    for source in _SOURCE_COLUMNS:
        conditions = {
            f"{source}_failures": col("failed"),
            f"{source}_logins": ~col("failed"),
        }
        features_df = with_daily_history(features_df, attempts, [source], conditions)
    return features_df.select(
        "log_id",
        "ts",
        "failed",
        *(log1p(name).alias(name) for name in FAILURE_FEATURES),
    )


def fit_failure_model(features_df: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a failure probability model on the `build_attempt_features` rows before `cutoff`."""
    return fit_risk_model(
        features_df.where(col("ts") < timestamp(cutoff)), FAILURE_FEATURES, "failed"
    )


def score_unusual_logins(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Score each login by how anomalous its time of day, IP address and device are for that account.

    Each attribute's surprisal is `log2((earlier_logins + 1) / (alike + 1))` bits, where `alike` counts the account's
    logins on earlier days with the same value. For time of day, logins are weighted by circular distance.
    A value the account always uses scores 0, and an unseen value scores higher the longer the account's history is.
    New accounts and missing addresses or devices score 0. Version numbers are ignored when comparing devices.
    Logins without a user or timestamp have no history to compare against and are kept with null scores.
    """
    attributes = {
        "address": col("ip_address"),
        "device": regexp_replace(nullif("user_agent", lit("")), "[0-9]+", ""),
    }
    logins = materialize(
        logs.where(is_login()).select(
            col("id").alias("log_id"),
            "user_id",
            "ts",
            "ip_address",
            day_of("ts").alias("day"),
            *(
                when(value.isNotNull(), xxhash64(value)).alias(name)
                for name, value in attributes.items()
            ),
        )
    )
    is_scorable = isnotnull("user_id") & isnotnull("ts")
    history = logins.where(is_scorable)
    hour_conditions = {f"hour_{hour}": F.hour("ts") == hour for hour in range(24)}
    weighted_count_sql = " + ".join(
        f"{name} * {_time_similarity_sql(hour + 0.5)}"
        for hour, name in enumerate(hour_conditions)
    )
    scored_df = with_daily_history(
        logins, history, ["user_id"], {"earlier_logins": lit(True), **hour_conditions}
    )
    scored_df = scored_df.withColumn(
        "time_surprise",
        expr(f"log2((earlier_logins + 1) / ({weighted_count_sql} + 1))"),
    ).drop(*hour_conditions)
    for name in attributes:
        scored_df = with_daily_history(
            scored_df, history, ["user_id", name], {"alike": lit(True)}
        )
        surprisal = expr(
            f"IF({name} IS NULL, 0, log2((earlier_logins + 1) / (alike + 1)))"
        )
        scored_df = scored_df.withColumn(f"{name}_surprise", surprisal).drop(
            "alike", name
        )

    surprisal_cols = [f"{name}_surprise" for name in ("time", *attributes)]
    metric_cols = (
        when(is_scorable, col(name)).alias(name)
        for name in ("earlier_logins", *surprisal_cols)
    )
    return (
        lookup_join(scored_df, users.selectExpr("id AS user_id", "email"), ["user_id"])
        .select("log_id", "user_id", "email", "ts", "ip_address", *metric_cols)
        .withColumn("score", reduce(add, map(col, surprisal_cols)))
    )


def _time_similarity_sql(hour: float) -> str:
    """Return SQL for the similarity, from 0 to 1, between the row's time of day and `hour`."""
    circular_distance = f"12 - abs(12 - abs(hour(ts) + minute(ts) / 60 - {hour}D))"
    return f"exp(-pow(greatest(({circular_distance}) / {_TIME_BANDWIDTH_HOURS} - 1, 0), 2) / 2)"
