"""Jobs that process logins and logouts, and maintain the resulting sessions and audit log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorward.functions.secrets import ALL_SCHEMES, PasswordScheme
from doorward.jobs.common import EXPORT_CLOCK, prepare_output_folder
from doorward.operators import authorization, logins
from doorward.plans.groups import union_all
from doorward.plans.lineage import materialize
from doorward.schema import LOGIN_LOGS, SESSIONS
from doorward.sources import daily_log, files
from doorward.sources.snapshots import Snapshot, Source, open_tables
from doorward.tables import Tables, get_max_id


def process_logins(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
) -> DataFrame:
    """Authenticate every login attempt, and commit the new sessions together with the log rows.

    Issued tokens are written to `outcomes/` and omitted from the returned summary.
    """
    committed = Snapshot.open(spark, source).commit(
        prepare_output_folder(
            spark, output_dir, "process_logins", source=source, schemes=schemes
        ),
        lambda tables: logins.decide_logins(tables, tables.login_attempts, schemes),
        logins.login_changes,
    )
    return committed.outcomes.select(
        "request_id", "outcome", "status", "user_id", "message", "expires_at"
    )


def process_logouts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Process every logout request, and commit the revoked sessions together with the log rows."""
    committed = Snapshot.open(spark, source).commit(
        prepare_output_folder(spark, output_dir, "process_logouts", source=source),
        lambda tables: logins.decide_logouts(tables, tables.api_calls),
        logins.logout_changes,
    )
    return committed.outcomes.drop("ts", "token")


def sessions_after_traffic(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
) -> DataFrame:
    """Apply logins and logouts to the sessions table, commit it, and return each session with its origin."""
    base_snapshot = Snapshot.open(spark, source)
    new_snapshot, _ = base_snapshot.commit(
        prepare_output_folder(
            spark, output_dir, "sessions_after_traffic", source=source, schemes=schemes
        ),
        lambda tables: _decide_logins_and_logouts(tables, schemes),
        logins.session_changes,
    )
    existing_sessions = new_snapshot.tables.sessions.where(
        col("id") <= base_snapshot.tables.last_id("sessions")
    )
    sessions_by_origin = [
        existing_sessions.selectExpr(
            "'stored' AS origin", "id AS source_id", *SESSIONS.columns
        ),
        new_snapshot.added("sessions").selectExpr(
            "'issued' AS origin", "request_id AS source_id", *SESSIONS.columns
        ),
    ]
    return union_all(sessions_by_origin).withColumnRenamed("id", "session_id")


def append_audit_log(
    spark: SparkSession,
    source: Source,
    log_dir: str | None = None,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
) -> DataFrame:
    """Append login and logout events to the daily log at `log_dir`, and return their stored rows.

    If the log does not exist, it is initialized from `login_logs`. Appends are idempotent: requests that
    are already logged are skipped, so a batch can be fully or partially replayed.
    """
    tables = open_tables(spark, source)
    path = log_dir or files.new_scratch_path(spark, "login_log")
    daily_log.create_daily_log(tables.login_logs, path)
    log = daily_log.read_daily_log(spark, path)

    events = logins.logged_events(
        materialize(_decide_logins_and_logouts(tables, schemes).drop("token"))
    )
    new_events = events.join(
        daily_log.get_logs_for_requests(log, events), daily_log.REQUEST_KEY, "left_anti"
    )
    last_id = get_max_id(log, tables.last_id("login_logs"))
    daily_log.append_to_daily_log(logins.audit_rows(new_events, last_id), path)

    stored_logs = daily_log.get_logs_for_requests(
        daily_log.read_daily_log(spark, path), events
    )
    return stored_logs.select(
        *daily_log.REQUEST_KEY, *LOGIN_LOGS.columns
    ).withColumnRenamed("id", "log_id")


def live_sessions(
    spark: SparkSession, source: Source, clock: datetime = EXPORT_CLOCK
) -> DataFrame:
    """Return unrevoked, unexpired sessions, flagging those that account reactivation would make valid again."""
    return authorization.classify_sessions(open_tables(spark, source), clock)


def _decide_logins_and_logouts(
    tables: Tables, schemes: Sequence[PasswordScheme]
) -> DataFrame:
    return union_all(
        [
            logins.decide_logins(tables, tables.login_attempts, schemes),
            logins.decide_logouts(tables, tables.api_calls),
        ]
    )
