"""Jobs that train a model and return its predictions alongside the actual outcomes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorward.functions.times import midnight_before, timestamp
from doorward.jobs.common import EXPORT_CLOCK, prepare_output_folder
from doorward.models import (
    dormancy,
    load_forecast,
    login_risk,
    role_suggestions,
    usage_clusters,
)
from doorward.models.common import with_risk_score
from doorward.plans.lineage import materialize
from doorward.sources import files
from doorward.sources.parquet import compute_or_load_table, save_table
from doorward.sources.snapshots import Source, open_tables


def predict_login_failure(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = EXPORT_CLOCK,
    held_out_days: int = 15,
) -> DataFrame:
    """Predict the failure probability of each login attempt in the holdout period, training on earlier attempts.

    The model is saved to `model/`, and reruns load it instead of retraining.
    """
    cutoff = midnight_before(clock, held_out_days)
    folder = prepare_output_folder(
        spark,
        output_dir,
        "predict_login_failure",
        source=source,
        clock=clock,
        cutoff=cutoff,
    )
    features = materialize(
        login_risk.build_attempt_features(open_tables(spark, source).login_logs)
    )
    model = _load_or_fit_model(
        spark, f"{folder}/model", lambda: login_risk.fit_failure_model(features, cutoff)
    )
    return with_risk_score(
        model, features.where(col("ts") >= timestamp(cutoff))
    ).select("log_id", "failed", "risk")


def predict_dormancy(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = EXPORT_CLOCK,
    held_out_days: int = dormancy.HORIZON.days,
) -> DataFrame:
    """Predict each account's probability of not logging in for three weeks from the start of the holdout period.

    The model is saved to `model/`, and reruns load it instead of retraining.
    """
    cutoff = midnight_before(clock, held_out_days)
    folder = prepare_output_folder(
        spark, output_dir, "predict_dormancy", source=source, clock=clock, cutoff=cutoff
    )
    tables = open_tables(spark, source)
    users, logs = tables.users, tables.login_logs
    model = _load_or_fit_model(
        spark,
        f"{folder}/model",
        lambda: dormancy.fit_dormancy_model(users, logs, cutoff),
    )
    return with_risk_score(
        model, dormancy.build_account_features(users, logs, cutoff)
    ).select("user_id", "went_dormant", "risk")


def forecast_login_load(
    spark: SparkSession,
    source: Source,
    clock: datetime = EXPORT_CLOCK,
    held_out_days: int = 7,
) -> DataFrame:
    """Forecast hourly logins for one week from the start of the holdout period, for capacity planning."""
    start = midnight_before(clock, held_out_days)
    return load_forecast.forecast_login_load(
        open_tables(spark, source).login_logs, start
    )


def score_unusual_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Score each login by how far its time, IP address and device deviate from the account's baseline."""
    tables = open_tables(spark, source)
    return login_risk.score_unusual_logins(tables.login_logs, tables.users)


def cluster_users_by_usage(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clusters: int = 8,
) -> DataFrame:
    """Cluster users by the resources they request, and write each cluster's mean profile to `profiles/`."""
    folder = prepare_output_folder(
        spark, output_dir, "cluster_users_by_usage", source=source, clusters=clusters
    )
    tables = open_tables(spark, source)
    members = compute_or_load_table(
        spark,
        f"{folder}/members",
        lambda: usage_clusters.cluster_users(tables, tables.access_requests, clusters),
    )
    save_table(usage_clusters.compute_mean_profiles(members), f"{folder}/profiles")
    return members.drop("shares")


def recommend_roles(spark: SparkSession, source: Source, count: int = 3) -> DataFrame:
    """Recommend roles for each user, and backtest them against the user's most recently granted role."""
    return role_suggestions.backtest_suggestions(open_tables(spark, source), count)


def _load_or_fit_model(
    spark: SparkSession, path: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    if files.exists(spark, path):
        return PipelineModel.load(path)
    model = fit()
    files.write_once(spark, path, model.save)
    return model
