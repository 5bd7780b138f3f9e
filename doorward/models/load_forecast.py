"""Forecast hourly login volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_dt_interval, pmod, zeroifnull

from doorward.functions.log_events import is_login
from doorward.functions.times import timestamp
from doorward.plans.groups import count_by
from doorward.plans.lineage import materialize

HOURS_PER_WEEK = 7 * 24
# Weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.8


def forecast_login_load(logs: DataFrame, start: datetime) -> DataFrame:
    """Return `(hour_start, actual, forecast)` for the week beginning at `start`, based on all prior weeks.

    The forecast is the weekday's weighted average load times the hour's share of daily load. Pooling all days
    to estimate the hourly profile is far less noisy than averaging each hour of the week separately.
    """
    logins = logs.where(
        is_login() & (col("ts") < timestamp(start + timedelta(weeks=1)))
    )
    elapsed_hours = floor(
        floor((col("ts") - timestamp(start)).cast("decimal(19,6)")).cast("bigint")
        / 3600
    )
    weeks_ago = (-floor(elapsed_hours / HOURS_PER_WEEK)).alias("weeks_ago")
    hour_of_week = pmod(elapsed_hours, lit(HOURS_PER_WEEK)).alias("hour")
    hourly_counts = materialize(count_by(logins, [weeks_ago, hour_of_week], "logins"))

    # Normalize the weights to sum to 1 over the weeks since the log began.
    history = hourly_counts.where("weeks_ago > 0")
    num_weeks = history.select(F.max("weeks_ago")).scalar()
    weight = (
        (1 - _WEEKLY_DECAY)
        * F.pow(_WEEKLY_DECAY, col("weeks_ago") - 1)
        / (1 - F.pow(_WEEKLY_DECAY, num_weeks))
    )
    baseline = (
        history.withColumn("weighted", weight * col("logins"))
        .groupBy("hour")
        .agg(F.sum("weighted").alias("usual"))
    )

    weekday_total = F.sum("usual").over(Window.partitionBy(floor(col("hour") / 24)))
    hour_of_day_total = F.sum("usual").over(Window.partitionBy(col("hour") % 24))
    return (
        logs.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
        .toDF("hour")
        .join(baseline, "hour", "left")
        .join(hourly_counts.where("weeks_ago = 0"), "hour", "left")
        .select(
            (timestamp(start) + make_dt_interval(hours=col("hour").cast("int"))).alias(
                "hour_start"
            ),
            zeroifnull("logins").alias("actual"),
            zeroifnull(
                weekday_total
                * hour_of_day_total
                / baseline.select(F.sum("usual")).scalar()
            ).alias("forecast"),
        )
    )
