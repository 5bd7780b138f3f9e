"""Detection of password guessing and account takeover."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from doorward.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from doorward.functions.log_events import is_failure, is_login
from doorward.functions.secrets import ALL_SCHEMES, PasswordScheme, password_matches
from doorward.functions.text import is_missing
from doorward.functions.times import hour_start, interval, time_slot
from doorward.plans.groups import count_by, first_per_key, repartition_for_compute
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.plans.ordered import with_preceding_aggregates


def detect_brute_force_bursts(
    logs: DataFrame, max_gap: timedelta = timedelta(minutes=5), min_failures: int = 5
) -> DataFrame:
    """Find bursts of at least `min_failures` failures on one email, each at most `max_gap` after the previous one.

    Failures within one time slot of length `max_gap` always belong to the same burst. Slots are therefore
    pre-aggregated, so even a heavily targeted email contributes only one row per slot to the window function.
    """
    failures = logs.where(is_failure() & isnotnull("ts")).withColumn(
        "slot", time_slot("ts", max_gap)
    )
    slot_stats = failures.groupBy("attempted_email", "slot").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        count("*").alias("failures"),
    )
    email_window = Window.partitionBy("attempted_email").orderBy("slot")
    continues_burst = col("first") - lag("last").over(email_window) <= interval(max_gap)
    burst_window = Window.partitionBy("attempted_email", "started_at")
    burst_slots = (
        slot_stats.withColumn(
            "opening", when(continues_burst, None).otherwise(col("first"))
        )
        .withColumn(
            "started_at",
            F.max("opening").over(
                email_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "ended_at": F.max("last").over(burst_window),
                "failures": F.sum("failures").over(burst_window),
            }
        )
        .where(col("failures") >= min_failures)
    )
    slot_addresses = failures.select("attempted_email", "slot", "ip_address").distinct()
    return (
        lookup_join(slot_addresses, burst_slots, ["attempted_email", "slot"], "inner")
        .groupBy("attempted_email", "started_at", "ended_at", "failures")
        .agg(count_distinct("ip_address").alias("addresses"))
    )


def detect_logins_after_failures(logs: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find logins preceded by at least `min_failures` failures since the account's previous login."""
    attempts = logs.where(is_login() | is_failure()).dropna(subset=["user_id", "ts"])
    streaks = with_preceding_aggregates(
        attempts.select("id", "user_id", "ts", "ip_address", "success"),
        ["user_id"],
        ["ts", "id"],
        totals={"streak": col("success").cast("int")},
    )
    # A streak contains at most one successful login, so `max` just selects that row's values.
    per_address = streaks.groupBy("user_id", "streak", "ip_address").agg(
        expr("max(IF(success, id, NULL)) AS log_id"),
        expr("max(IF(success, ts, NULL)) AS ts"),
        expr("count_if(NOT success) AS failures"),
        expr("min(IF(success, NULL, ts)) AS first_failure_at"),
    )
    per_streak = per_address.groupBy("user_id", "streak").agg(
        F.max("log_id").alias("log_id"),
        F.max("ts").alias("ts"),
        expr("max(IF(log_id IS NULL, NULL, ip_address)) AS ip_address"),
        F.sum("failures").alias("failures"),
        F.min("first_failure_at").alias("first_failure_at"),
        expr(
            "sum(IF(log_id IS NULL OR ip_address IS NULL, 0, failures)) AS same_address"
        ),
    )
    return per_streak.where(
        isnotnull("log_id") & (col("failures") >= min_failures)
    ).select(
        "log_id",
        "user_id",
        "ts",
        "ip_address",
        "failures",
        "first_failure_at",
        "same_address",
    )


def detect_password_spraying(
    logs: DataFrame, min_emails: int = 10, min_failures_per_login: int = 4
) -> DataFrame:
    """Find IP addresses that mostly failed across many emails in one clock hour, and the accounts they accessed."""
    keys = ["ip_address", "hour_start"]
    attempts = logs.dropna(subset=["ip_address", "ts"]).withColumn(
        "hour_start", hour_start("ts")
    )
    flagged_addresses = materialize(
        attempts.where(is_login() | is_failure())
        .groupBy(*keys)
        .agg(
            expr("count_if(NOT success) AS failures"),
            expr("count_if(success) AS logins"),
            expr("count(DISTINCT IF(success, NULL, attempted_email)) AS emails_failed"),
        )
        .where(
            (col("emails_failed") >= min_emails)
            & (col("failures") >= col("logins") * min_failures_per_login)
        )
    )
    # Collect accounts only for flagged addresses, to avoid large arrays for busy office gateways.
    logins = lookup_join(
        attempts.where(is_login()), flagged_addresses.select(*keys), keys, "left_semi"
    )
    accessed_accounts = logins.groupBy(*keys).agg(
        collect_sorted_set("user_id").alias("users_entered")
    )
    return flagged_addresses.join(accessed_accounts, keys, "left").withColumn(
        "users_entered", coalesce_to_empty_array("users_entered")
    )


def detect_new_address_logins(logs: DataFrame) -> DataFrame:
    """Find logins from an IP address that is new to the account, excluding the account's first login."""
    logins = logs.where(is_login()).dropna(subset=["user_id", "ts", "ip_address"])
    order_by = ["ts", "id"]

    def get_first_login_ids(column: str) -> DataFrame:
        occurrences = logins.select("user_id", column, *order_by).dropna()
        return first_per_key(occurrences, ["user_id", column], order_by).select("id")

    with_previous = with_preceding_aggregates(
        logins.select("id", "user_id", "ts", "ip_address"),
        ["user_id"],
        order_by,
        latest={"previous": struct("ip_address", "ts")},
    )
    return (
        with_previous.where("previous.ip_address <> ip_address")
        .join(get_first_login_ids("ip_address"), "id", "left_semi")
        .join(
            get_first_login_ids("user_agent").withColumn("first_use", lit(True)),
            "id",
            "left",
        )
        .selectExpr(
            "id AS log_id",
            "user_id",
            "ts",
            "ip_address",
            "previous.ip_address AS previous_address",
            "previous.ts AS previous_ts",
            "first_use IS NOT NULL AS new_agent",
        )
    )


def audit_weak_passwords(
    users: DataFrame,
    attempts: DataFrame,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
    top_n: int = 20,
    min_reach: int = 3,
) -> DataFrame:
    """Find accounts using one of the `top_n` attempted passwords, ranked by distinct emails targeted (`reach`).

    The passwords are not exposed: they appear neither in the result nor as literals in the query plan.
    """
    credentials = (
        attempts.where(~is_missing("email", "password"))
        .select("password", "email")
        .distinct()
    )
    common_passwords = count_by(credentials, ["password"], "reach").where(
        col("reach") >= min_reach
    )
    ranking = sort_array(collect_list(struct(-col("reach"), "password", "reach")))
    top_passwords = (
        common_passwords.orderBy(desc("reach"), "password")
        .limit(top_n)
        .agg(ranking.alias("ranking"))
        .select(posexplode("ranking"))
        .selectExpr("pos + 1 AS password_rank", "col.password", "col.reach")
    )
    # Every hash has its own salt, so each account needs `top_n` checks. The broadcast has at most `top_n` rows.
    candidates = repartition_for_compute(users).withColumn(
        "password_rank", explode(sequence(lit(1), lit(top_n)))
    )
    return (
        candidates.join(broadcast(top_passwords), "password_rank")
        .where(password_matches(col("password"), col("password_hash"), schemes))
        .selectExpr("id AS user_id", "email", "active", "password_rank", "reach")
    )
