"""Account activity metrics: sessions, logouts, retention and active users."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from doorward.functions.log_events import is_login, is_logout
from doorward.functions.times import day_of, interval, seconds_between, week_of
from doorward.operators.logins import SESSION_LIFETIME
from doorward.plans.groups import count_by, union_all
from doorward.plans.ordered import with_preceding_aggregates

_ACTIVE_USER_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def filter_valid_logins(logs: DataFrame) -> DataFrame:
    """Return logins with a non-null user id and timestamp."""
    return logs.where(is_login() & isnotnull("user_id") & isnotnull("ts"))


def compute_logout_durations(
    logs: DataFrame, lookback: timedelta = SESSION_LIFETIME
) -> DataFrame:
    """Match each logout to the user's latest login at or before it, if that was less than `lookback` earlier."""
    events = (
        logs.where(is_login() | is_logout())
        .select("id", "user_id", "ts", is_logout().alias("leaving"))
        .dropna()
    )
    with_latest_login = with_preceding_aggregates(
        events,
        ["user_id"],
        ["ts", "leaving", "id"],
        latest={"login": when(~col("leaving"), struct("id", "ts"))},
    )
    is_recent = col("ts") - col("login.ts") < interval(lookback)
    return (
        with_latest_login.where("leaving")
        .withColumn("login", when(is_recent, col("login")))
        .selectExpr(
            "id AS logout_id",
            "user_id",
            "ts AS logout_at",
            "login.id AS login_id",
            "login.ts AS login_at",
        )
        .withColumn("seconds", seconds_between(col("login_at"), col("logout_at")))
    )


def compute_peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute each user's peak number of concurrent sessions and when it was first reached.

    A session is counted over `[created_at, expires_at)`, because revocation times are not stored.
    """
    deltas = sessions.where("expires_at > created_at").selectExpr(
        "user_id",
        "id",
        "inline(array(struct(created_at AS at, 1 AS step), struct(expires_at AS at, -1 AS step)))",
    )
    # Expirations sort first on equal timestamps, so a session does not overlap the one it replaces.
    running_totals = with_preceding_aggregates(
        deltas, ["user_id"], ["at", "step", "id"], totals={"already_open": col("step")}
    )
    return (
        running_totals.where("step = 1")
        .groupBy("user_id")
        .agg(
            count("*").alias("session_count"),
            expr("max(already_open) + 1 AS peak"),
            expr("min_by(at, struct(-already_open, at)) AS peak_at"),
        )
    )


def reconcile_sessions_with_log(sessions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the `(user_id, ts)` keys whose session count and login count differ."""
    session_starts = sessions.selectExpr(
        "user_id", "created_at AS ts", "1 AS session"
    ).dropna()
    logins = filter_valid_logins(logs).selectExpr("user_id", "ts", "1 AS login")
    mismatch_type = (
        when(col("login_count") == 0, "no_login")
        .when(col("session_count") == 0, "no_session")
        .otherwise("count_differs")
    )
    return (
        union_all([session_starts, logins])
        .groupBy("user_id", "ts")
        .agg(
            count("session").alias("session_count"), count("login").alias("login_count")
        )
        .where("session_count <> login_count")
        .withColumn("problem", mismatch_type)
    )


def compute_signup_retention(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute weekly login retention for each weekly signup cohort, starting with the signup week."""
    cohorts = users.select(
        col("id").alias("user_id"), week_of("created_at").alias("cohort_week")
    ).dropna()
    active_weeks = (
        filter_valid_logins(logs)
        .select("user_id", week_of("ts").alias("week"))
        .distinct()
    )
    cohort_activity = active_weeks.join(cohorts, "user_id").where("week >= cohort_week")
    week_number = expr("int(datediff(week, cohort_week) div 7)").alias("week_number")
    return (
        count_by(cohort_activity, ["cohort_week", week_number], "retained")
        .join(count_by(cohorts, ["cohort_week"], "cohort_size"), "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_number",
            "cohort_size",
            "retained",
            "retained / cohort_size AS rate",
        )
    )


def compute_rolling_active_users(logs: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, and new users, for each day with a login.

    A user is counted only via their latest active day, which is carried forward until their next one.
    This turns distinct counts into sums, so only totals per day and gap are exploded across the windows.
    """
    max_window_days = max(_ACTIVE_USER_WINDOWS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    active_days = (
        filter_valid_logins(logs)
        .select("user_id", day_of("ts").alias("day"))
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("stands_for"),
            lag("day").over(user_window).isNull().alias("first"),
        )
    )
    exploded = count_by(active_days, active_days.columns, "users").withColumn(
        "age", expr("explode(sequence(0, stands_for - 1))")
    )
    count_conditions = {
        name: col("age") < days for name, days in _ACTIVE_USER_WINDOWS.items()
    }
    count_conditions["new_users"] = expr("first AND age = 0")
    return (
        exploded.groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            *(
                F.sum(when(condition, col("users")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .where("daily_users > 0")
    )
