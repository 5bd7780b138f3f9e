"""Approximate aggregations using bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from doorward.functions.log_events import is_failure
from doorward.functions.times import day_of, seconds_between
from doorward.plans.groups import count_by
from doorward.plans.joins import lookup_join

# 2^15 HyperLogLog registers: at most 32 KiB per sketch and a standard error of 0.6%.
HLL_PRECISION = 15
_SKETCH_COLUMNS = {"emails": "attempted_email", "addresses": "ip_address"}


def build_daily_source_sketches(
    logs: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return the exact `row_count` and mergeable HyperLogLog sketches of `emails` and `addresses` per `day`."""
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    by_day = logs.where("ts IS NOT NULL").groupBy(day_of("ts").alias("day"))
    return by_day.agg(count("*").alias("row_count"), *sketches)


def estimate_distinct_sources(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `emails` and `addresses` over an inclusive date range as one row, without rescanning the log."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    )
    return sketches.where(col("day").between(start_date, end_date)).agg(*estimates)


def estimate_trailing_distinct_sources(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct counts for each day in `sketches` and for the trailing window of `days` days ending on it."""
    trailing = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{days}d")
                for name in _SKETCH_COLUMNS
            )
        )
    )
    daily = [hll_sketch_estimate(name).alias(f"{name}_1d") for name in _SKETCH_COLUMNS]
    return sketches.select("day", "row_count", *daily).join(trailing, "day")


def estimate_token_age_quantiles(
    sessions: DataFrame, requests: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Summarize token age in seconds at request time per resource: exact count and maximum, approximate quantiles."""
    issued_tokens = sessions.groupBy("token").agg(
        F.min("created_at").alias("created_at")
    )
    distinct_requests = (
        requests.select("request_id", "ts", "token", "resource").dropna().distinct()
    )
    age = seconds_between(col("created_at"), col("ts"))
    return (
        lookup_join(distinct_requests, issued_tokens, ["token"], "inner")
        .where("created_at <= ts")
        .groupBy("resource")
        .agg(
            count("*").alias("requests"),
            percentile_approx(age, [0.5, 0.9, 0.99], int(1 / rank_error)).alias("ages"),
            F.max(age).alias("max_age"),
        )
        .selectExpr(
            "resource",
            "requests",
            "ages[0] AS p50",
            "ages[1] AS p90",
            "ages[2] AS p99",
            "max_age",
        )
    )


def find_failure_heavy_hitters(logs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the emails and IP addresses that account for at least `min_share` of all failures.

    A Misra-Gries summary yields a bounded candidate set with no false negatives. A second scan counts
    only those candidates, so the long tail of values is never shuffled and each `estimate` is exact.
    """
    failures = logs.where(is_failure()).selectExpr(
        "attempted_email AS email", "ip_address AS address"
    )
    columns = failures.columns
    summary = (
        failures.freqItems(columns, min_share / 2)
        .toDF(*columns)
        .unpivot([], columns, "kind", "values")
    )
    # Safe to broadcast: there are at most 2 / min_share candidates per column.
    candidates = broadcast(summary.select("kind", explode("values").alias("value")))
    sources = failures.unpivot([], columns, "kind", "value").join(
        candidates, ["kind", "value"], "left_semi"
    )
    return (
        count_by(sources, ["kind", "value"], "estimate")
        .withColumn("total_failures", failures.select(count("*")).scalar())
        .where(try_divide("estimate", "total_failures") >= min_share)
    )
