"""Predict which accounts will stop logging in."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log1p, when

from doorward.analytics.activity import filter_valid_logins
from doorward.functions.times import seconds_between, timestamp
from doorward.models.common import fit_risk_model
from doorward.plans.lineage import materialize

HORIZON = timedelta(weeks=3)
_LOOKBACK_WINDOWS = {
    "logins_1w": timedelta(weeks=1),
    "logins_3w": timedelta(weeks=3),
    "logins_6w": timedelta(weeks=6),
}
FEATURES = ["days_idle", *_LOOKBACK_WINDOWS]


def build_account_features(
    users: DataFrame, logs: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build log-scaled recency and frequency features for each account in `users` that logged in before `cutoff`.

    The label `went_dormant` is true if no login followed within `horizon`. Only the label uses data past the cutoff.
    """
    ts, cutoff_ts = col("ts"), timestamp(cutoff)
    days_idle = (
        seconds_between(F.max(when(ts < cutoff_ts, ts)), cutoff_ts)
        / timedelta(days=1).total_seconds()
    )
    login_counts = {
        name: count_if((ts >= timestamp(cutoff - lookback)) & (ts < cutoff_ts))
        for name, lookback in _LOOKBACK_WINDOWS.items()
    }
    return (
        filter_valid_logins(logs)
        .where(ts < timestamp(cutoff + horizon))
        .groupBy("user_id")
        .agg(
            (F.max(ts) < cutoff_ts).alias("went_dormant"),
            *(
                log1p(value).alias(name)
                for name, value in {"days_idle": days_idle, **login_counts}.items()
            ),
        )
        .where("days_idle IS NOT NULL")
        .join(users.selectExpr("id AS user_id"), "user_id", "left_semi")
    )


def fit_dormancy_model(
    users: DataFrame, logs: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> PipelineModel:
    """Train on account features as of `cutoff - horizon`, so every label is known by `cutoff`."""
    examples = materialize(
        build_account_features(users, logs, cutoff - horizon, horizon)
    )
    return fit_risk_model(examples, FEATURES, "went_dormant")
