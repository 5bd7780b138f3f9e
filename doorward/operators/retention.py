"""Archival of rows that the service will no longer return."""

from datetime import datetime

from pyspark.sql.functions import col

from doorward.operators.authorization import is_live
from doorward.operators.reports import is_recent_failure, get_login_histories
from doorward.plans.lineage import materialize
from doorward.schema import ARCHIVES
from doorward.tables import Changes, Tables


def build_archive_changes(tables: Tables, as_of: datetime) -> Changes:
    """Retain live sessions, recent failures and each user's login history; archive all other sessions and logs.

    Service responses from `as_of` onward are unaffected, and archiving is idempotent for the same `as_of`.
    """
    history_ids = get_login_histories(
        tables.login_logs.select("id", "user_id", "ts")
    ).selectExpr("id", "true AS shown")
    logs = tables.login_logs.join(history_ids.distinct(), "id", "left")
    flagged_tables = {
        "sessions": tables.sessions.withColumn("kept", is_live(as_of)),
        "login_logs": materialize(
            logs.withColumn("kept", col("shown") | is_recent_failure(as_of))
        ),
    }
    return Changes(
        replaced={
            table_name: df.where("kept") for table_name, df in flagged_tables.items()
        },
        appended={
            archive_name: flagged_tables[spec.name]
            .where("kept IS NOT TRUE")
            .select(*spec.columns)
            for archive_name, spec in ARCHIVES.items()
        },
    )
