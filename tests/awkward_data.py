"""A small synthetic dataset of edge cases.

All accounts, passwords and tokens are fake, and the text is deliberately malformed. The data has duplicate
keys, orphaned foreign keys and skew (one account owns a third of the rows). Timestamps include ties, boundary
values and times in daylight-saving gaps.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    BASE_TIME,
    LOGIN,
    LOGOUT,
    WRONG_PASSWORD,
    at,
    make_log_row,
    session,
    sha256_hash,
    user,
)

SKEWED_USER_ID = 1
_USER_IDS = [-7, *range(1, 37), 2**40, 2**40 + 3]
_MISSING_USER_ID = 2**40 + 9
_NAMES = [
    None,
    "",
    " Padded ",
    "Zoë",
    'O"Neil\n',
    "😀" * 100,
    "n" * 100 + "   ",
    "Plain",
    "Plain",
]
_LONG_NAMES = ["n" * 101, " " + "😀" * 100]
_FLAGS = [True] * 8 + [False, None]
_INVALID_EMAILS = [
    "",
    "no-at",
    "a@-x.example",
    "a@x..example",
    "é@x.example",
    "a@x.example\n",
    "a" * 250 + "@x.example",
]
_WEAK_PASSWORDS = ["made-up-weak-1", "made-up-weak-2"]
_NUMBERS = [
    None,
    None,
    "",
    "0",
    "-0",
    "1",
    "2",
    "+3",
    " \t4",
    "5x",
    "007",
    "-2",
    "x",
    "٣",
    "1e3",
    "9" * 18,
    "9" * 19,
]
_BOUNDARY_TIMESTAMPS = [
    BASE_TIME,
    datetime(2024, 1, 23),
    datetime(2023, 12, 31, 12),
    datetime(2024, 1, 29, 12),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 11, 5, 1, 55),
    datetime(1970, 1, 1),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -1e-6, 1e-6, -300, 300, 600, 3600)
]


def generate_edge_case_rows(seed=7):
    """Generate edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    rows = {"users": _users(rng), **_generate_catalog(rng)}
    rows["sessions"] = _generate_sessions(rng)
    rows["login_logs"] = _generate_login_logs(rng, rows["users"])
    rows["registrations"] = _generate_requests(
        rng, 120, lambda: {"body": _random_registration_body(rng)}
    )
    rows["login_attempts"] = _generate_requests(
        rng, 250, lambda: _random_login_attempt(rng, rows["users"])
    )
    rows["access_requests"] = _generate_requests(
        rng, 900, lambda: _random_access_request(rng, rows["sessions"])
    )
    rows["api_calls"] = _generate_requests(
        rng, 800, lambda: _random_api_call(rng, rows["sessions"])
    )
    rows["account_imports"] = [
        _random_import_line(rng, line_id) for line_id in range(-5, 100)
    ]
    return rows


def _random_timestamp(rng):
    return rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)


def _maybe_null(rng, value):
    return value if rng.random() < 0.9 else None


def _random_user_id(rng):
    return (
        SKEWED_USER_ID
        if rng.random() < 1 / 3
        else rng.choice([*_USER_IDS, _MISSING_USER_ID])
    )


def _users(rng):
    users = {
        user_id: user(
            user_id,
            last_name=rng.choice(_NAMES),
            first_name=rng.choice(_NAMES),
            active=user_id == SKEWED_USER_ID or rng.choice(_FLAGS),
            created_at=_maybe_null(rng, _random_timestamp(rng)),
            updated_at=_maybe_null(rng, _random_timestamp(rng)),
        )
        for user_id in _USER_IDS
    }
    emails = {
        20: "U2@x.example",
        21: "U2@X.EXAMPLE",
        22: "u3@x.example",
        23: "É@x.example",
        24: "é@x.example",
        25: "",
    }
    hashes = {
        26: "!locked",
        27: sha256_hash("pw-27", ""),
        28: sha256_hash("pw-28").upper(),
        29: "sha256$a$b$c",
    }
    hashes |= {
        30: sha256_hash(_WEAK_PASSWORDS[0]),
        31: sha256_hash(_WEAK_PASSWORDS[1], "00ff"),
    }
    for user_id, email in emails.items():
        users[user_id]["email"] = email
    for user_id, password_hash in hashes.items():
        users[user_id]["password_hash"] = password_hash
    users[32]["last_name"] = _LONG_NAMES[0]
    return list(users.values())


def _generate_catalog(rng):
    role_names = [
        "admin",
        "moderator",
        "user",
        "Admin",
        "legacy_a",
        "legacy_b",
        "legacyx",
        "équipe",
        "twin",
        "idle",
        "empty",
    ]
    roles = [
        {"id": key, "name": name, "description": None, "created_at": None}
        for key, name in enumerate(role_names, 1)
    ]
    resource_actions = [
        (resource, action)
        for resource in ("users", "docs", "")
        for action in ("read", "write", "delete", "export")
    ]
    definitions = [
        (f"{action}_{resource}", resource, action)
        for resource, action in resource_actions
    ]
    definitions += [
        ("read_docs_again", "docs", "read"),
        ("browse_posts", "posts", "read"),
        ("write_posts", "blog", "write"),
    ]
    permissions = [
        {
            "id": key,
            "name": name,
            "resource": resource,
            "action": action,
            "description": rng.choice([None, "« x »"]),
        }
        for key, (name, resource, action) in enumerate(definitions, 1)
    ]
    permissions.append(
        {
            "id": 17,
            "name": "approve_docs",
            "resource": "docs",
            "action": "approve",
            "description": "",
        }
    )
    # Role 12 and permission 18 are orphaned references, and the last grant is duplicated.
    grants = {
        1: range(1, 11),
        2: [1, 5, 6],
        3: [5],
        4: [8, 17, 18],
        5: [5, 7],
        6: [12],
        7: [6],
    }
    grants |= {8: [6, 13], 9: [6, 13], 10: [1, 2], 12: [1, 2, 9, 9]}
    role_probabilities = {
        1: 0.4,
        2: 0.4,
        3: 0.8,
        4: 0.2,
        5: 0.3,
        6: 0.2,
        7: 0.2,
        8: 0.3,
        9: 0.3,
        11: 0.2,
        12: 0.15,
    }
    user_roles = [
        {
            "user_id": user_id,
            "role_id": role_id,
            "assigned_at": _maybe_null(rng, _random_timestamp(rng)),
        }
        for user_id in [*_USER_IDS[:-1], _MISSING_USER_ID]
        for role_id, probability in role_probabilities.items()
        if user_id == SKEWED_USER_ID or rng.random() < probability
    ]
    return {
        "access_roles": roles,
        "permissions": permissions,
        "role_permissions": [
            {"role_id": role, "permission_id": key}
            for role, keys in grants.items()
            for key in keys
        ],
        "user_roles": [*user_roles, user_roles[0]],
    }


def _generate_sessions(rng):
    sessions = [session(1, SKEWED_USER_ID, expires_at=at(days=100))]
    for session_id in range(2, 150):
        created_at = _maybe_null(
            rng, rng.choice([_random_timestamp(rng), at(rng.randrange(-30, 30))])
        )
        expires_at = rng.choice(
            [_random_timestamp(rng), at(rng.randrange(-30, 30)), at(days=1), at(days=1)]
        )
        overrides = {
            "created_at": created_at,
            "expires_at": expires_at,
            "active": rng.choice(_FLAGS),
        }
        sessions.append(session(session_id, _random_user_id(rng), **overrides))
    return [
        *sessions,
        session(150, 2, token=""),
        session(151, 4),
        session(152, 4, token="t-151", expires_at=at(10)),
    ]


def _generate_login_logs(rng, users):
    emails = {row["id"]: row["email"] for row in users}
    typo_fns = [
        str.upper,
        " {} ".format,
        "{}x".format,
        lambda text: text[1:],
        lambda text: text[1::-1] + text[2:],
    ]
    typo_fns += [lambda text: text.replace("x.", "😀."), lambda text: text * 30]
    rows = []
    for log_id in rng.sample(range(10_000), 1500):
        user_id = _random_user_id(rng)
        message = rng.choices([LOGIN, LOGOUT, WRONG_PASSWORD, None], [25, 12, 60, 3])[0]
        ip_address = rng.choice(
            [
                "192.0.2.1",
                f"198.51.100.{user_id % 100 // 2 + (user_id % 6 == 1) * rng.randrange(2)}",
            ]
        )
        row = make_log_row(
            log_id,
            user_id,
            _maybe_null(rng, _random_timestamp(rng)),
            message,
            attempted_email=emails.get(user_id, "gone@x"),
        )
        if message == WRONG_PASSWORD and rng.random() < 0.4:
            row |= {
                "user_id": None,
                "attempted_email": rng.choice(typo_fns)(row["attempted_email"]),
            }
        if rng.random() < (0.4 if message == WRONG_PASSWORD else 0.01):
            ip_address = "2001:db8::bad"
        if message is None:
            row["success"] = rng.random() < 0.5
        row["ip_address"] = _maybe_null(rng, ip_address)
        row["user_agent"] = rng.choice([None, "", "a/1", "a/2", "b" * 3000])
        rows.append(row)
    return rows


def _generate_requests(rng, count, make_payload):
    """Generate shuffled requests with tied timestamps and some duplicate deliveries."""
    ids = rng.sample(range(-1000, 2**62), count)
    requests = [
        {"request_id": key, "ts": at(rng.randrange(-30, 30)), **make_payload()}
        for key in ids
    ]
    requests += rng.sample(requests, count // 10)
    rng.shuffle(requests)
    return requests


def _random_token(rng, sessions):
    token = (
        sessions[0]["token"] if rng.random() < 0.2 else rng.choice(sessions)["token"]
    )
    return rng.choices(
        [token, None, "", f"Bearer {token}", token.upper(), "t-151"],
        [88, 2, 2, 2, 2, 4],
    )[0]


def _random_email(rng):
    new_email = f"new{rng.randrange(25)}@x.example"
    existing_email = f"u{rng.randrange(1, 37)}@x.example"
    return rng.choice(
        [new_email, existing_email] * 3 + [None, rng.choice(_INVALID_EMAILS)]
    )


def _random_registration_body(rng):
    fields = {
        "email": _random_email(rng),
        "password": rng.choice(["made-up-new"] * 8 + [" ", "", None]),
        "nom": rng.choice(_NAMES + _LONG_NAMES),
        "prenom": rng.choice(_NAMES),
        "Email": "ignored@x.example",
        "extra": {"email": "nested@x.example"},
    }
    payload = {
        key: fields[key]
        for key in rng.sample(list(fields), len(fields))
        if rng.random() < 0.95
    }
    body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [None, "", body[:-2], f"[{body}]", f"{body} x", body * 2, "null"]
    return rng.choices([body, *malformed_bodies], [86] + [2] * len(malformed_bodies))[0]


def _random_login_attempt(rng, users):
    account = users[1] if rng.random() < 0.3 else rng.choice(users)
    emails = [
        account["email"],
        account["email"].upper(),
        None,
        "e" * 256,
        "e" * 255 + "  ",
        _random_email(rng),
    ]
    passwords = [
        f"pw-{account['id']}",
        rng.choice(_WEAK_PASSWORDS),
        "made-up-new",
        "",
        None,
    ]
    return {
        "email": rng.choices(emails, [60, 4, 2, 2, 2, 30])[0],
        "password": rng.choices(passwords, [50, 15, 31, 2, 2])[0],
    }


def _random_access_request(rng, sessions):
    return {
        "token": _random_token(rng, sessions),
        "resource": rng.choice(["users", "docs", "docs", "", "Docs", None]),
        "action": rng.choice(
            ["read", "read", "write", "delete", "export", "approve", None]
        ),
    }


def _random_api_call(rng, sessions):
    weights = {
        "logout": 6,
        "profile": 10,
        "logs": 10,
        "list_users": 25,
        "get_user": 12,
        "user_permissions": 10,
    }
    weights |= {"update_user": 30, "delete_user": 6, "health": 1, None: 1}
    endpoint = rng.choices(list(weights), list(weights.values()))[0]
    token = _random_token(rng, sessions)
    target_id = rng.choices(
        [_random_user_id(rng), None, -1, _MISSING_USER_ID + 2], [90, 4, 3, 3]
    )[0]
    # The skewed account's main token is never logged out and no other user deletes it, so most of its calls succeed.
    if endpoint == "logout" and token == sessions[0]["token"]:
        token = "t-151"
    if endpoint == "delete_user" and target_id == SKEWED_USER_ID:
        token = sessions[0]["token"]
    return {
        "token": token,
        "endpoint": endpoint,
        "target_id": target_id,
        "page_text": rng.choice(_NUMBERS),
        "limit_text": rng.choice(_NUMBERS),
        "last_name": rng.choice(["Plain"] * 12 + _NAMES + _LONG_NAMES),
        "first_name": rng.choice([None, None, None, "Zoë"]),
        "active": rng.choice(_FLAGS),
    }


def _random_import_line(rng, line_id):
    return {
        "line_id": line_id,
        "email": _random_email(rng),
        "password_hash": rng.choice(
            [sha256_hash("made-up-import")] * 8 + [None, "", "h" * 256, "h" * 255 + " "]
        ),
        "last_name": rng.choice(_NAMES + _LONG_NAMES),
        "first_name": rng.choice(_NAMES),
        "active": rng.choice(_FLAGS),
        "updated_at": _maybe_null(rng, _random_timestamp(rng)),
        "role_names": _maybe_null(
            rng,
            rng.choices(
                ["user", "admin", "Admin", "USER", "équipe", None], k=rng.randrange(4)
            ),
        ),
    }
