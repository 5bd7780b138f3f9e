"""Helpers for building test tables and comparing results. All users, passwords and tokens in the tests are synthetic."""

import hashlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from doorward import Tables
from doorward.schema import SPECS

BASE_TIME = datetime(2024, 1, 30, 12)
LOGIN = "Connexion réussie"
LOGOUT = "Déconnexion"
WRONG_PASSWORD = "Mot de passe incorrect"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(minutes=0, **offset):
    """Return a timestamp offset from `BASE_TIME`."""
    return BASE_TIME + timedelta(minutes=minutes, **offset)


def sha256_hash(password, salt="5a17"):
    return f"sha256${salt}${hashlib.sha256((salt + password).encode()).hexdigest()}"


def sha256_matches(password, stored_hash):
    return stored_hash.count("$") == 2 and stored_hash == sha256_hash(
        password, stored_hash.split("$")[1]
    )


def user(user_id, **overrides):
    """Build an active user record with the password `pw-<user_id>`."""
    defaults = {
        "email": f"u{user_id}@x.example",
        "password_hash": sha256_hash(f"pw-{user_id}"),
        "active": True,
    }
    return {"id": user_id, **defaults, **overrides}


def session(session_id, user_id, **overrides):
    """Build an active session record with the token `t-<session_id>`, expiring one day after `BASE_TIME`."""
    defaults = {
        "token": f"t-{session_id}",
        "created_at": at(days=-1),
        "expires_at": at(days=1),
        "active": True,
    }
    return {"id": session_id, "user_id": user_id, **defaults, **overrides}


def make_request(request_id, **overrides):
    """Build a request record timestamped `request_id` minutes after `BASE_TIME`."""
    return {"request_id": request_id, "ts": at(request_id), **overrides}


def make_log_row(log_id, user_id, ts, message=LOGIN, **overrides):
    defaults = {
        "attempted_email": f"u{user_id}@x.example",
        "success": message in (LOGIN, LOGOUT),
    }
    return {
        "id": log_id,
        "user_id": user_id,
        "ts": ts,
        "message": message,
        **defaults,
        **overrides,
    }


def make_admin_records(*user_ids):
    """Build records for admins who can read, write and delete users, each with the session token `t-<user_id>`."""
    actions = {1: "read", 2: "write", 3: "delete"}
    return {
        "users": [user(user_id) for user_id in user_ids],
        "sessions": [session(user_id, user_id) for user_id in user_ids],
        "access_roles": [{"id": 1, "name": "admin"}, {"id": 2, "name": "user"}],
        "permissions": [
            {
                "id": permission_id,
                "name": f"{action}_users",
                "resource": "users",
                "action": action,
            }
            for permission_id, action in actions.items()
        ],
        "role_permissions": [
            {"role_id": 1, "permission_id": permission_id} for permission_id in actions
        ],
        "user_roles": [{"user_id": user_id, "role_id": 1} for user_id in user_ids],
    }


def make_arrow_table(name, records):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in SPECS[name].columns.items()
        ]
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(spark, name, records):
    """Create a DataFrame with the named table's schema, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(name, records), SPECS[name].ddl)


def make_tables(spark, **records):
    """Build `Tables` from in-memory records. Omitted tables are empty."""
    return Tables(
        {
            name: lambda name=name: make_df(spark, name, records.get(name, []))
            for name in SPECS
        }
    )


def write_export(folder, records):
    """Write one Parquet file per table to an export folder. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SPECS:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_export(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SPECS
    }


def collect_records(df):
    """Collect rows as dicts, using Arrow to avoid time zone conversion of naive timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = (tuple(row.values()) for row in collect_records(selected_df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows):
    """Convert dicts to a multiset for comparisons that ignore row order and floating-point noise."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(
                sorted((key, to_hashable(item)) for key, item in value.items())
            )
        if isinstance(value, list):
            return tuple(map(to_hashable, value))
        return f"{value:.9f}" if isinstance(value, float) else value

    return Counter(map(to_hashable, rows))


def run_sql(folder, statement):
    """Run DuckDB SQL over an export and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def read_all_text(folder):
    """Read all files under a folder as text, for checking that a secret was not persisted."""
    contents = []
    for path in Path(folder).rglob("*"):
        if path.suffix == ".parquet" and path.is_file():
            contents.append(str(pq.ParquetFile(path).read().to_pylist()))
        elif path.is_file():
            contents.append(path.read_bytes().decode(errors="ignore"))
    return "\n".join(contents)
