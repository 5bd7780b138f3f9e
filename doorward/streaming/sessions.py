"""Track each token's lifecycle: issue, use, logout and expiry.

An issue or logout event may arrive arbitrarily late, after the uses it affects. Storing uses as keyed
state would put all uses of a service token in one row. Instead, issues and logouts are partitioned by
token hash, and evaluated uses by token hash and day. Each batch evaluates its own uses, re-evaluates
earlier ones that its issues and logouts may affect, and reads only the buckets that contain them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.times import day_of
from doorward.plans.groups import first_per_key, union_all
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.sources.literals import create_literal_df
from doorward.streaming.runner import DEFAULT_OPTIONS, StreamOptions, for_each_batch
from doorward.streaming.sinks import KeyedTable, hash_bucket

_EVENTS_SCHEMA = (
    "kind string, id bigint, token string, ts timestamp_ntz, expires_at timestamp_ntz"
)
_STATES_SCHEMA = "request_id bigint, token string, ts timestamp_ntz, state string, session_id bigint, revoked_at timestamp_ntz"


def build_token_events(
    sessions: DataFrame, api_calls: DataFrame, access_requests: DataFrame
) -> DataFrame:
    """Union issue, logout and use events into one table or stream of `(kind, id, token, ts, expires_at)`."""
    issues = sessions.selectExpr(
        "'issue' AS kind", "id", "token", "created_at AS ts", "expires_at"
    )
    logouts = api_calls.where("endpoint = 'logout'").selectExpr(
        "'logout' AS kind", "request_id AS id", "token", "ts"
    )
    uses = access_requests.selectExpr(
        "'use' AS kind", "request_id AS id", "token", "ts"
    )
    return union_all([issues, logouts, uses]).where("token <> ''")


def get_token_states_at_use(uses: DataFrame, events: DataFrame) -> DataFrame:
    """Return the token's state at the time of each use: `unknown`, `logged_out`, `expired` or `live`.

    An issue event with a null timestamp is treated as the earliest event. A logout applies only
    within the session's lifetime.
    """
    issues = events.where("kind = 'issue'").selectExpr(
        "token", "ts AS issued_at", "id AS session_id", "expires_at"
    )
    sessions = first_per_key(issues, ["token"], ["issued_at", "session_id"])
    revocations = (
        lookup_join(
            events.where("kind = 'logout'").select("token", "ts"),
            sessions,
            ["token"],
            "inner",
        )
        .where("(issued_at IS NULL OR issued_at <= ts) AND ts < expires_at")
        .groupBy("token")
        .agg(F.min("ts").alias("revoked_at"))
    )
    state_expr = """CASE
        WHEN session_id IS NULL OR ts < issued_at THEN 'unknown'
        WHEN revoked_at <= ts THEN 'logged_out'
        WHEN expires_at <= ts THEN 'expired'
        ELSE 'live' END"""
    return (
        lookup_join(
            uses.select("id", "token", "ts").distinct(),
            sessions.join(revocations, "token", "left"),
            ["token"],
        )
        .withColumn("state", expr(state_expr))
        .selectExpr(
            "id AS request_id",
            "token",
            "ts",
            "state",
            "IF(state = 'unknown', NULL, session_id) AS session_id",
            "IF(state = 'logged_out', revoked_at, NULL) AS revoked_at",
        )
    )


def get_session_states_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_session_state`."""
    bucket_expr = concat_ws("_", _token_bucket(spark, folder), unix_date(day_of("ts")))
    return KeyedTable(
        f"{folder}/states",
        ["request_id"],
        create_literal_df(spark, [], _STATES_SCHEMA),
        bucket_expr,
    )


class SessionTracker:
    """Applies batches of events from `build_token_events` to the tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._bucket = _token_bucket(spark, folder)
        self._facts = KeyedTable(
            f"{folder}/tokens",
            ["kind", "id"],
            create_literal_df(spark, [], _EVENTS_SCHEMA),
            self._bucket,
        )
        self._states = get_session_states_table(spark, folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's issue and logout events, then the token states of new and affected uses."""
        lifecycle_events = batch.where("kind <> 'use'").distinct()
        self._facts.upsert(lifecycle_events, batch_id)
        uses = materialize(
            union_all(
                [batch.where("kind = 'use'"), self._overturnable(lifecycle_events)]
            )
        )
        stored_events = self._facts.read(self._facts.buckets_of(uses))
        matching_events = lookup_join(
            stored_events, uses.select("token").distinct(), ["token"], "left_semi"
        )
        self._states.upsert(get_token_states_at_use(uses, matching_events), batch_id)

    def _overturnable(self, lifecycle_events: DataFrame) -> DataFrame:
        """Return evaluated uses of the tokens in `lifecycle_events`, from each bucket's earliest event day on."""
        event_day = coalesce(unix_date(day_of("ts")), lit(-(2**31)))
        min_days = dict(
            lifecycle_events.groupBy(self._bucket).agg(F.min(event_day)).collect()
        )
        partitions = (
            (name, *map(int, name.split("_"))) for name in self._states.buckets()
        )
        states = self._states.read(
            name
            for name, bucket, day in partitions
            if bucket in min_days and day >= min_days[bucket]
        )
        affected_states = lookup_join(
            states, lifecycle_events.select("token").distinct(), ["token"], "left_semi"
        )
        return affected_states.selectExpr("request_id AS id", "token", "ts")


def stream_session_state(
    events: DataFrame, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Maintain `get_token_states_at_use` results for a `build_token_events` stream, handling out-of-order events."""
    return for_each_batch(
        events, folder, SessionTracker(events.sparkSession, folder).apply, options
    )


def _token_bucket(spark: SparkSession, folder: str) -> Column:
    return hash_bucket(spark, folder, "token")
