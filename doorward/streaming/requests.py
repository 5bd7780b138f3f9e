"""Streaming request processing: authorization, logins, registrations and user updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.secrets import ALL_SCHEMES, SCRYPT, PasswordScheme
from doorward.operators.authorization import authorize
from doorward.operators.grants import get_memberships
from doorward.operators.logins import decide_logins, login_changes
from doorward.operators.registration import (
    decide_registrations,
    decode_bodies,
    emails_held_by,
    registration_changes,
)
from doorward.operators.reports import find_users
from doorward.operators.updates import EDITABLE, decide_updates, last_updates
from doorward.plans.lineage import materialize
from doorward.sources.parquet import save_table
from doorward.sources.snapshots import Snapshot, is_snapshot
from doorward.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    for_each_batch,
    deduplicate_requests,
)
from doorward.streaming.sinks import (
    KeyedTable,
    list_batch_ids,
    batch_path,
    read_batches,
)
from doorward.tables import Changes, Tables

# Maximum batch size at which the join keys are still small enough to broadcast.
SMALL_BATCH_MAX_ROWS = 50_000
_DECISIONS_SCHEMA = "request_id bigint, ts timestamp_ntz, resource string, action string, outcome string, status int, user_id bigint"


def stream_authorize(
    tables: Tables,
    requests: DataFrame,
    folder: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Authorize each access request exactly once against static tables, as of its `ts`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        save_table(
            authorize(_prune_tables_for_batch(batch, tables), batch),
            batch_path(f"{folder}/decisions", batch_id),
        )

    return for_each_batch(
        deduplicate_requests(requests), folder, process_batch, options
    )


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decisions written by `stream_authorize` so far."""
    return read_batches(spark, f"{folder}/decisions", _DECISIONS_SCHEMA)


def stream_logins(
    snapshot: Snapshot,
    attempts: DataFrame,
    folder: str,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Process each login attempt exactly once. Every batch publishes a snapshot with its sessions and log rows."""

    def decide(tables: Tables, batch: DataFrame) -> DataFrame:
        return decide_logins(tables, batch, schemes)

    return _commit_batches(snapshot, attempts, folder, decide, login_changes, options)


def stream_registrations(
    snapshot: Snapshot,
    registrations: DataFrame,
    folder: str,
    scheme: PasswordScheme = SCRYPT,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Create accounts from registrations. Each batch builds on the previous snapshot, so emails stay unique."""

    def decide(tables: Tables, batch: DataFrame) -> DataFrame:
        users = (
            find_users(tables.users, decode_bodies(batch), "email")
            if _is_small_batch(batch)
            else tables.users
        )
        return decide_registrations(tables, batch, scheme, emails_held_by(users))

    return _commit_batches(
        snapshot, registrations, folder, decide, registration_changes, options
    )


def list_published_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List the snapshot paths committed by `stream_logins` or `stream_registrations`, oldest first."""
    paths = [
        batch_path(f"{folder}/snapshots", batch_id)
        for batch_id in list_batch_ids(spark, f"{folder}/snapshots")
    ]
    return paths if not paths or is_snapshot(spark, paths[-1]) else paths[:-1]


def get_current_users_table(tables: Tables, folder: str) -> KeyedTable:
    """Return the output table of `stream_user_updates`, with the `last_request_id` applied to each user."""
    return KeyedTable(
        f"{folder}/users",
        ["id"],
        tables.users.withColumn("last_request_id", lit(None).cast("bigint")),
    )


def stream_user_updates(
    tables: Tables,
    api_calls: DataFrame,
    folder: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Upsert authorized user updates as they arrive, ignoring any that are not newer than the stored row.

    This also makes redeliveries idempotent, so the stream can be stateless.
    """
    users = get_current_users_table(tables, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(
            last_updates(decide_updates(_prune_tables_for_batch(batch, tables), batch))
        )
        stored_users = (
            users.read(users.buckets_of(updates))
            .withColumnRenamed("updated_at", "held_at")
            .drop(*EDITABLE)
        )
        candidate_updates = stored_users.join(updates, "id")
        newer_updates = candidate_updates.where(
            "last_request_id IS NULL OR updated_at > held_at OR (updated_at = held_at AND request_id > last_request_id)"
        )
        users.upsert(
            newer_updates.withColumn("last_request_id", col("request_id")), batch_id
        )

    return for_each_batch(
        api_calls.where("endpoint = 'update_user'"), folder, process_batch, options
    )


def _is_small_batch(batch: DataFrame) -> bool:
    return batch.count() <= SMALL_BATCH_MAX_ROWS


def _prune_tables_for_batch(batch: DataFrame, tables: Tables) -> Tables:
    """For a small batch, keep only the sessions and accounts it references. The rest are scanned but not shuffled."""
    if not _is_small_batch(batch):
        return tables
    sessions = materialize(
        tables.sessions.join(batch.select("token").distinct(), "token", "left_semi")
    )
    user_ids = sessions.select("user_id")
    if "target_id" in batch.columns:
        user_ids = user_ids.union(batch.select("target_id"))
    users = find_users(tables.users, user_ids.toDF("id"), "id")
    return tables.replacing(
        sessions=sessions, users=users, user_roles=get_memberships(tables, user_ids)
    )


def _commit_batches(
    initial: Snapshot,
    requests: DataFrame,
    folder: str,
    decide: Callable[[Tables, DataFrame], DataFrame],
    build_changes: Callable[[Tables, DataFrame], Changes],
    options: StreamOptions,
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            batch_path(f"{folder}/snapshots", version)
            for version in (batch_id - 1, batch_id)
        )
        snapshot = Snapshot.open(initial.spark, previous_path) if batch_id else initial
        snapshot.commit(
            current_path, lambda tables: decide(tables, batch), build_changes
        )

    return for_each_batch(
        deduplicate_requests(requests), folder, process_batch, options
    )
