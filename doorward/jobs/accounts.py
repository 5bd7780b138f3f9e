"""Jobs that create, update, import and delete accounts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from doorward.functions.secrets import SCRYPT, PasswordScheme
from doorward.functions.text import is_missing
from doorward.jobs.common import EXPORT_CLOCK, prepare_output_folder
from doorward.operators import credentials, deletions, imports, registration, updates
from doorward.operators.grants import accounts
from doorward.operators.reports import select_public_fields
from doorward.operators.rows import nullify_foreign_key
from doorward.plans.groups import count_by
from doorward.plans.joins import lookup_join
from doorward.sources.parquet import compute_or_load_table, save_table
from doorward.sources.snapshots import CommittedBatch, Snapshot, Source, open_tables


def decode_request_bodies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse raw registration bodies into typed columns and write the ids of malformed requests to `quarantine/`.

    Reads `registrations.parquet` or a `registrations.json` folder. Passwords are never written.
    """
    folder = prepare_output_folder(
        spark, output_dir, "decode_request_bodies", source=source
    )
    bodies = registration.decode_bodies(open_tables(spark, source).registrations)
    redacted = bodies.withColumn("has_password", ~is_missing("password")).drop(
        "password"
    )
    decoded = save_table(redacted, f"{folder}/decoded")
    save_table(
        decoded.where("NOT readable").select("request_id", "ts"), f"{folder}/quarantine"
    )
    return decoded


def hash_passwords(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    scheme: PasswordScheme = SCRYPT,
) -> DataFrame:
    """Hash each registration's password with a new salt and write the results to `hashes/`."""
    folder = prepare_output_folder(
        spark, output_dir, "hash_passwords", source=source, scheme=scheme
    )
    decoded = registration.decode_bodies(open_tables(spark, source).registrations)
    passwords = decoded.where(~is_missing("password")).select("request_id", "password")
    return save_table(credentials.hash_passwords(passwords, scheme), f"{folder}/hashes")


def register_users(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    scheme: PasswordScheme = SCRYPT,
) -> DataFrame:
    """Process registration requests and publish the new accounts with their default role."""
    committed = Snapshot.open(spark, source).commit(
        prepare_output_folder(
            spark, output_dir, "register_users", source=source, scheme=scheme
        ),
        lambda tables: registration.decide_registrations(
            tables, tables.registrations, scheme
        ),
        registration.registration_changes,
    )
    return committed.outcomes.drop("ts", "password_hash")


def update_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Process update requests and publish the users table with each account's latest accepted update."""
    return _commit_updates(spark, source, output_dir).outcomes.drop("ts", "caller_id")


def users_after_updates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the users table that `update_users` publishes, with the number of accepted `updates` per account."""
    snapshot, outcomes = _commit_updates(spark, source, output_dir)
    counts = count_by(outcomes.where("outcome = 'updated'"), ["user_id"], "updates")
    return (
        select_public_fields(snapshot.tables.users, "updated_at")
        .join(counts, "user_id", "left")
        .fillna({"updates": 0})
    )


def account_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the history of each account's names and active flag, with each version's validity period and author."""
    tables = open_tables(spark, source)
    return updates.account_history(
        tables, updates.decide_updates(tables, tables.api_calls)
    )


def delete_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Process account deletion requests, cascade to role assignments and sessions, and publish the tables."""
    snapshot = Snapshot.open(spark, source)
    committed = snapshot.commit(
        prepare_output_folder(spark, output_dir, "delete_users", source=source),
        lambda tables: deletions.decide_deletions(tables, tables.api_calls),
        deletions.deletion_changes,
    )
    return deletions.with_rows_affected(snapshot.tables, committed.outcomes).drop(
        "ts", "caller_id"
    )


def logs_after_deletes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all log rows to `login_logs/`, nulling `user_id` and setting `detached` for deleted users."""
    folder = prepare_output_folder(
        spark, output_dir, "logs_after_deletes", source=source
    )
    tables = open_tables(spark, source)
    deleted_ids = compute_or_load_table(
        spark,
        f"{folder}/deleted",
        lambda: deletions.deleted_ids(
            deletions.decide_deletions(tables, tables.api_calls)
        ),
    )
    logs = nullify_foreign_key(
        tables.login_logs.withColumn("had_user", isnotnull("user_id")),
        "user_id",
        deleted_ids,
    )
    flagged_logs = logs.withColumn(
        "detached", expr("had_user AND user_id IS NULL")
    ).drop("had_user")
    return (
        save_table(flagged_logs, f"{folder}/login_logs")
        .withColumnRenamed("id", "log_id")
        .drop("ip_address", "user_agent")
    )


def import_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Upsert imported accounts by email and assign their roles. Write invalid lines to `quarantine/` with a reason."""
    folder = prepare_output_folder(
        spark, output_dir, "import_accounts", source=source, clock=clock
    )
    before = Snapshot.open(spark, source)
    lines = before.tables.account_imports
    save_table(imports.find_invalid_lines(lines), f"{folder}/quarantine")
    after, outcomes = before.commit(
        folder,
        partial(imports.decide_import, lines=lines),
        partial(imports.import_changes, lines=lines, now=clock),
    )
    return lookup_join(
        outcomes, count_by(after.added("user_roles"), ["user_id"], "links"), ["user_id"]
    ).selectExpr(
        "line_id",
        "outcome",
        "IF(outcome = 'inserted', NULL, user_id) AS user_id",
        "zeroifnull(links) AS roles_added",
    )


def users_after_import(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Upsert imported accounts without assigning roles, publish the users table and report each row's `change`."""
    before = Snapshot.open(spark, source)
    lines = before.tables.account_imports
    after, outcomes = before.commit(
        prepare_output_folder(
            spark, output_dir, "users_after_import", source=source, clock=clock
        ),
        partial(imports.decide_import, lines=lines),
        partial(imports.upsert_changes, lines=lines, now=clock),
    )
    users = accounts(
        after.tables,
        "email",
        "password_hash",
        *updates.EDITABLE,
        "created_at",
        "updated_at",
    )
    upserted = outcomes.where("outcome IN ('inserted', 'updated')")
    return users.join(upserted, "user_id", "left").selectExpr(
        "email", *users.drop("email").columns, "coalesce(outcome, 'kept') AS change"
    )


def _commit_updates(
    spark: SparkSession, source: Source, output_dir: str | None
) -> CommittedBatch:
    return Snapshot.open(spark, source).commit(
        prepare_output_folder(spark, output_dir, "update_users", source=source),
        lambda tables: updates.decide_updates(tables, tables.api_calls),
        updates.update_changes,
    )
