"""Table schemas for the account service: columns, keys, length limits and defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_EMAIL_LENGTH = 255
NAME_MAX_LENGTHS = {"last_name": 100, "first_name": 100}
ACCOUNT_MAX_LENGTHS = {
    "email": MAX_EMAIL_LENGTH,
    "password_hash": 255,
    **NAME_MAX_LENGTHS,
}


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a table.

    Parquet does not enforce the constraints; `doorward.operators.constraints` reports violations.

    Attributes:
        columns: Mapping of column name to Spark SQL type.
        key: Primary key columns.
        required: Non-nullable columns.
        unique: Column groups with a unique constraint.
        limits: Maximum length in characters per string column.
        emails: Columns that must contain a well-formed email address.
        parents: Mapping of foreign key column to the table whose `id` it references. Deleting the parent
            deletes the row if the column is required and sets the column to null otherwise.
        default_true: Columns that default to true when omitted on insert.
        default_now: Columns that default to the current time when omitted on insert.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    emails: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    default_true: tuple[str, ...] = ()
    default_now: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    @property
    def has_ids(self) -> bool:
        """Whether new rows in this table are assigned an id."""
        return self.key == ("id",)


USERS = TableSpec(
    "users",
    {
        "id": "bigint",
        "email": "string",
        "password_hash": "string",
        "last_name": "string",
        "first_name": "string",
        "active": "boolean",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    required=("id", "email", "password_hash"),
    unique=(("id",), ("email",)),
    limits=ACCOUNT_MAX_LENGTHS,
    emails=("email",),
    default_true=("active",),
    default_now=("created_at", "updated_at"),
)

ACCESS_ROLES = TableSpec(
    "access_roles",
    {
        "id": "bigint",
        "name": "string",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
    required=("id", "name"),
    unique=(("id",), ("name",)),
    limits={"name": 255},
)

PERMISSIONS = TableSpec(
    "permissions",
    {
        "id": "bigint",
        "name": "string",
        "resource": "string",
        "action": "string",
        "description": "string",
    },
    required=("id", "name", "resource", "action"),
    unique=(("id",), ("name",), ("resource", "action")),
    limits={"name": 255, "resource": 100, "action": 50},
)

USER_ROLES = TableSpec(
    "user_roles",
    {"user_id": "bigint", "role_id": "bigint", "assigned_at": "timestamp_ntz"},
    key=("user_id", "role_id"),
    required=("user_id", "role_id"),
    unique=(("user_id", "role_id"),),
    parents={"user_id": "users", "role_id": "access_roles"},
    default_now=("assigned_at",),
)

ROLE_PERMISSIONS = TableSpec(
    "role_permissions",
    {"role_id": "bigint", "permission_id": "bigint"},
    key=("role_id", "permission_id"),
    required=("role_id", "permission_id"),
    unique=(("role_id", "permission_id"),),
    parents={"role_id": "access_roles", "permission_id": "permissions"},
)

SESSIONS = TableSpec(
    "sessions",
    {
        "id": "bigint",
        "user_id": "bigint",
        "token": "string",
        "created_at": "timestamp_ntz",
        "expires_at": "timestamp_ntz",
        "active": "boolean",
    },
    required=("id", "user_id", "token", "expires_at"),
    unique=(("id",), ("token",)),
    limits={"token": 255},
    parents={"user_id": "users"},
    default_true=("active",),
    default_now=("created_at",),
)

LOGIN_LOGS = TableSpec(
    "login_logs",
    {
        "id": "bigint",
        "user_id": "bigint",
        "attempted_email": "string",
        "ts": "timestamp_ntz",
        "ip_address": "string",
        "user_agent": "string",
        "success": "boolean",
        "message": "string",
    },
    required=("id", "attempted_email", "success"),
    unique=(("id",),),
    limits={"attempted_email": MAX_EMAIL_LENGTH, "ip_address": 45},
    parents={"user_id": "users"},
    default_now=("ts",),
)

ACCOUNT_IMPORTS = TableSpec(
    "account_imports",
    {
        "line_id": "bigint",
        "email": "string",
        "password_hash": "string",
        "last_name": "string",
        "first_name": "string",
        "active": "boolean",
        "updated_at": "timestamp_ntz",
        "role_names": "array<string>",
    },
    key=("line_id",),
    required=("email", "password_hash"),
    unique=(("email",),),
    limits=ACCOUNT_MAX_LENGTHS,
    emails=("email",),
)


def _build_request_spec(table_name: str, **columns: str) -> TableSpec:
    return TableSpec(
        table_name,
        {"request_id": "bigint", "ts": "timestamp_ntz", **columns},
        key=("request_id",),
    )


# Captured requests are delivered at least once: rows that share a request_id are duplicates.
REGISTRATIONS = _build_request_spec("registrations", body="string")
LOGIN_ATTEMPTS = _build_request_spec(
    "login_attempts", email="string", password="string"
)
ACCESS_REQUESTS = _build_request_spec(
    "access_requests", token="string", resource="string", action="string"
)
API_CALLS = _build_request_spec(
    "api_calls",
    token="string",
    endpoint="string",
    target_id="bigint",
    page_text="string",
    limit_text="string",
    last_name="string",
    first_name="string",
    active="boolean",
)

STORED_SPECS = (
    USERS,
    ACCESS_ROLES,
    PERMISSIONS,
    USER_ROLES,
    ROLE_PERMISSIONS,
    SESSIONS,
    LOGIN_LOGS,
)
INCOMING_SPECS = (
    REGISTRATIONS,
    LOGIN_ATTEMPTS,
    ACCESS_REQUESTS,
    API_CALLS,
    ACCOUNT_IMPORTS,
)
SPECS = {spec.name: spec for spec in (*STORED_SPECS, *INCOMING_SPECS)}

# A snapshot may also contain rows archived from these tables by the retention policy.
ARCHIVES = {"archived_sessions": SESSIONS, "archived_login_logs": LOGIN_LOGS}


def get_table_spec(table_name: str) -> TableSpec:
    """Return the spec for a table. An archive uses the spec of its source table."""
    return ARCHIVES.get(table_name) or SPECS[table_name]


def get_child_tables(table_name: str) -> list[tuple[TableSpec, str]]:
    """Return the tables that reference `table_name`, each with its foreign key column."""
    return [
        (spec, column)
        for spec in STORED_SPECS
        for column, parent in spec.parents.items()
        if parent == table_name
    ]
