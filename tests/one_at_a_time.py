"""Naive reference implementation that processes requests sequentially against in-memory tables."""

import json
import re
from copy import deepcopy
from datetime import datetime, timedelta

from doorward.schema import SPECS, STORED_SPECS
from tests.support import LOGIN, LOGOUT, WRONG_PASSWORD, sha256_hash, sha256_matches

_REQUIRED_ACTIONS = {
    "list_users": "read",
    "get_user": "read",
    "update_user": "write",
    "delete_user": "delete",
}
_ENDPOINT_BY_TABLE = {
    "registrations": "register",
    "login_attempts": "login",
    "access_requests": "access",
}
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
_EMAIL_PATTERN = re.compile(
    rf"[A-Za-z0-9.!#$%&'*+/=?^_`{{|}}~-]+@{_DOMAIN_LABEL_PATTERN}(\.{_DOMAIN_LABEL_PATTERN})*"
)


def get_ordered_requests(rows, endpoints=None):
    """Return deduplicated requests in processing order, optionally filtered by endpoint."""
    requests = {}
    for name in ("api_calls", *_ENDPOINT_BY_TABLE):
        for row in rows.get(name, []):
            requests[name, row["request_id"]] = {
                "endpoint": _ENDPOINT_BY_TABLE.get(name),
                **_fill_missing_columns(name, row),
            }
    filtered = (
        row
        for row in requests.values()
        if endpoints is None or row["endpoint"] in endpoints
    )
    return sorted(filtered, key=lambda row: (row["ts"], row["request_id"]))


class ReferenceModel:
    """In-memory model of the stored tables, held as lists of dicts that requests mutate in place."""

    def __init__(self, rows, last_user_id=10**6):
        self.tables = {
            spec.name: [
                _fill_missing_columns(spec.name, row) for row in rows.get(spec.name, [])
            ]
            for spec in STORED_SPECS
        }
        self.last_ids = {
            name: max([0, *(row["id"] for row in self.tables[name])])
            for name in ("sessions", "login_logs")
        }
        self.last_ids["users"] = last_user_id

    def answer(self, request, auth_state=None):
        """Process a request and return `(outcome, caller_id, response)`.

        If `auth_state` is given, authenticate and authorize the caller against that model instead.
        """
        endpoint = request["endpoint"]
        auth_model = auth_state or self
        if endpoint in ("register", "login"):
            outcome, response = getattr(self, endpoint)(request)
            return (
                outcome,
                response["user_id"] if outcome == "logged_in" else None,
                response,
            )
        if not hasattr(self, endpoint or "health"):
            return "ok", None, None
        if not request["token"]:
            return "missing_token", None, None
        if (caller_id := auth_model.caller(request)) is None:
            return "invalid_token", None, None
        required_permission = (
            ("users", _REQUIRED_ACTIONS[endpoint])
            if endpoint in _REQUIRED_ACTIONS
            else (request.get("resource"), request.get("action"))
        )
        if required_permission[0] is not None and required_permission not in [
            (p["resource"], p["action"]) for p in auth_model.held(caller_id)
        ]:
            return "forbidden", caller_id, None
        if (
            endpoint in ("get_user", "user_permissions", "update_user", "delete_user")
            and request["target_id"] is None
        ):
            return "invalid", caller_id, None
        outcome, response = getattr(self, endpoint)(request, caller_id)
        return outcome, caller_id, response

    def answer_batch(self, requests):
        """Process a batch of requests of one type and return their outcomes.

        Updates and deletes do not affect the authorization of callers in the same batch.
        """
        snapshot = deepcopy(self)
        return [
            self.answer(row, self if row["endpoint"] == "logout" else snapshot)[0]
            for row in requests
        ]

    def select(self, name, /, **filters):
        return [
            row
            for row in self.tables[name]
            if all(row[column] == value for column, value in filters.items())
        ]

    def insert(self, name, **values):
        self.last_ids[name] += 1
        self.tables[name].append(
            _fill_missing_columns(name, {"id": self.last_ids[name], **values})
        )
        return self.last_ids[name]

    def caller(self, request):
        for row in self.select("sessions", token=request["token"], active=True):
            if row["expires_at"] > request["ts"] and self.select(
                "users", id=row["user_id"], active=True
            ):
                return row["user_id"]
        return None

    def role_ids(self, user_id):
        return {
            user_role["role_id"]
            for user_role in self.select("user_roles", user_id=user_id)
        }

    def held(self, user_id):
        role_ids = self.role_ids(user_id) if self.select("users", id=user_id) else ()
        permission_ids = {
            grant["permission_id"]
            for grant in self.tables["role_permissions"]
            if grant["role_id"] in role_ids
        }
        return [
            row for row in self.tables["permissions"] if row["id"] in permission_ids
        ]

    def shown(self, account, *extra_columns):
        role_ids = self.role_ids(account["id"])
        roles = sorted(
            row["name"] for row in self.tables["access_roles"] if row["id"] in role_ids
        )
        public_fields = _select_columns(
            account,
            "id",
            "email",
            "last_name",
            "first_name",
            "active",
            "created_at",
            *extra_columns,
        )
        return public_fields | {"roles": roles}

    def log(self, request, user_id, email, message):
        success = message in (LOGIN, LOGOUT)
        self.insert(
            "login_logs",
            user_id=user_id,
            attempted_email=email,
            ts=request["ts"],
            success=success,
            message=message,
        )

    def register(self, request):
        try:
            body = json.loads(request["body"])
        except (TypeError, ValueError):
            body = None
        if not isinstance(body, dict):
            return "bad_body", None
        email = body.get("email")
        password = body.get("password")
        names = _truncate_names(body.get("nom"), body.get("prenom"))
        if not (email and password):
            return "missing_fields", None
        if self.select("users", email=email):
            return "email_taken", None
        if names is None or len(email) > 255 or not _EMAIL_PATTERN.fullmatch(email):
            return "invalid", None
        fields = {"email": email, **names, "created_at": request["ts"]}
        user_id = self.insert(
            "users",
            **fields,
            password_hash=sha256_hash(password),
            active=True,
            updated_at=request["ts"],
        )
        for role in self.select("access_roles", name="user"):
            self.tables["user_roles"].append(
                {
                    "user_id": user_id,
                    "role_id": role["id"],
                    "assigned_at": request["ts"],
                }
            )
        return "created", {"user_id": user_id, **fields}

    def login(self, request):
        email = request["email"]
        password = request["password"]
        if not (email and password):
            return "missing_fields", None
        if len(email.rstrip(" ")) > 255:
            return "invalid", None
        account = min(
            self.select("users", email=email), key=lambda row: row["id"], default=None
        )
        if account is None:
            outcome = "unknown_email"
            message = "Email inexistant"
        elif not account["active"]:
            outcome = "disabled"
            message = "Compte désactivé"
        elif not sha256_matches(password, account["password_hash"]):
            outcome = "wrong_password"
            message = WRONG_PASSWORD
        else:
            outcome, message = "logged_in", LOGIN
        self.log(request, account and account["id"], email[:255], message)
        if outcome != "logged_in":
            return outcome, None
        session_info = _get_user_profile(account) | {
            "expires_at": request["ts"] + timedelta(hours=24)
        }
        self.insert("sessions", **session_info, created_at=request["ts"], active=True)
        return outcome, session_info

    def access(self, request, caller_id):
        return "allowed", None

    def logout(self, request, caller_id):
        for row in self.select("sessions", token=request["token"]):
            row["active"] = False
        self.log(
            request, caller_id, self.select("users", id=caller_id)[0]["email"], LOGOUT
        )
        return "logged_out", {"user_id": caller_id}

    def profile(self, request, caller_id):
        return "ok", {"user": self.shown(self.select("users", id=caller_id)[0])}

    def logs(self, request, caller_id):
        oldest_first = sorted(
            self.select("login_logs", user_id=caller_id),
            key=lambda row: (row["ts"] or datetime.max, row["id"]),
        )
        return "ok", {"logs": oldest_first[::-1][:50]}

    def list_users(self, request, caller_id):
        page = _parse_leading_int(request["page_text"]) or 1
        size = _parse_leading_int(request["limit_text"]) or 10
        if min(page, size) < 0 or max(page, size, (page - 1) * size) >= 2**63:
            return "invalid", None
        users = sorted(self.tables["users"], key=lambda row: row["id"])
        pagination = {
            "page": page,
            "page_size": size,
            "total": len(users),
            "total_pages": -(-len(users) // size),
        }
        return "ok", {
            "pagination": pagination,
            "users": list(map(self.shown, users[(page - 1) * size :][:size])),
        }

    def get_user(self, request, caller_id):
        for account in self.select("users", id=request["target_id"]):
            return "ok", {"user": self.shown(account, "updated_at")}
        return "not_found", None

    def user_permissions(self, request, caller_id):
        permission_rows = sorted(
            self.held(request["target_id"]),
            key=lambda row: (row["resource"], row["action"], row["name"]),
        )
        permissions = [
            _select_columns(row, "name", "resource", "action", "description")
            for row in permission_rows
        ]
        return "ok", {"user_id": request["target_id"], "permissions": permissions}

    def update_user(self, request, caller_id):
        for account in self.select("users", id=request["target_id"]):
            if (
                names := _truncate_names(request["last_name"], request["first_name"])
            ) is None:
                return "invalid", None
            fields = {**names, "active": request["active"], "updated_at": request["ts"]}
            account.update(fields)
            return "updated", _get_user_profile(account) | fields
        return "not_found", None

    def delete_user(self, request, caller_id):
        target_id = request["target_id"]
        if target_id == caller_id:
            return "self_delete", None
        if not (matches := self.select("users", id=target_id)):
            return "not_found", None
        for name, column in {
            "users": "id",
            "user_roles": "user_id",
            "sessions": "user_id",
        }.items():
            self.tables[name] = [
                row for row in self.tables[name] if row[column] != target_id
            ]
        for row in self.select("login_logs", user_id=target_id):
            row["user_id"] = None
        return "deleted", _get_user_profile(matches[0])


def _fill_missing_columns(name, row):
    return {column: row.get(column) for column in SPECS[name].columns}


def _select_columns(row, *columns):
    return {column: row[column] for column in columns}


def _get_user_profile(account):
    return {
        "user_id": account["id"],
        **_select_columns(account, "email", "last_name", "first_name"),
    }


def _truncate_names(last_name, first_name):
    names = {"last_name": last_name, "first_name": first_name}
    if any(len((name or "").rstrip(" ")) > 100 for name in names.values()):
        return None
    return {column: name and name[:100] for column, name in names.items()}


def _parse_leading_int(text):
    match = re.match(r"\s*[+-]?\d+", text or "", re.ASCII)
    return int(match[0]) if match else 0
