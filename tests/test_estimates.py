"""Test the documented bounds of sketches, searches and greedy algorithms against brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import product

import pytest

from doorward.analytics import identities, peers, revocation, role_design, sketches
from doorward.jobs import activity, audits, security
from tests.one_at_a_time import ReferenceModel
from tests.support import (
    WRONG_PASSWORD,
    make_admin_records,
    make_df,
    make_log_row,
    read_export,
    collect_records,
    make_request,
    session,
    make_tables,
    collect_tuples,
    user,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def export(request):
    return request.getfixturevalue(request.param)


def join_requests_to_sessions(rows):
    """Deduplicate access requests and inner join them to sessions on token."""
    sessions_by_token = defaultdict(list)
    for row in rows["sessions"]:
        sessions_by_token[row["token"]].append(row)
    requests_by_id = {row["request_id"]: row for row in rows["access_requests"]}
    return [
        (req, sess)
        for req in requests_by_id.values()
        for sess in sessions_by_token[req["token"]]
    ]


def get_used_permissions_by_user(rows):
    """Map each active user to the names of the granted permissions they requested with a valid session."""
    requested_by_user = defaultdict(set)
    model = ReferenceModel(rows)
    for req, sess in join_requests_to_sessions(rows):
        if sess["active"] and sess["expires_at"] > req["ts"]:
            requested_by_user[sess["user_id"]].add((req["resource"], req["action"]))
    used_by_user = {
        user_id: {
            permission["name"]
            for permission in model.held(user_id)
            if (permission["resource"], permission["action"]) in pairs
        }
        for user_id, pairs in requested_by_user.items()
        if model.select("users", id=user_id, active=True)
    }
    return {user_id: names for user_id, names in used_by_user.items() if names}


def assert_peers_are_sound_and_complete(actual, usage_sets, recall=1.0):
    def jaccard(left_id, right_id):
        return len(usage_sets[left_id] & usage_sets[right_id]) / len(
            usage_sets[left_id] | usage_sets[right_id]
        )

    assert len({row["user_id"] for row in actual}) == len(actual)
    for row in actual:
        assert row["peer_id"] != row["user_id"] and row["set_size"] == len(
            usage_sets[row["user_id"]]
        )
        assert row["similarity"] == jaccard(row["user_id"], row["peer_id"]) >= 0.5
    expected_user_ids = {
        user_id
        for user_id in usage_sets
        if any(
            jaccard(user_id, peer_id) >= 0.6
            for peer_id in usage_sets
            if peer_id != user_id
        )
    }
    assert (
        len(expected_user_ids & {row["user_id"] for row in actual})
        >= recall * len(expected_user_ids)
        > 0
    )


def test_similar_usage_peers_match_brute_force(spark, export):
    usage_sets = defaultdict(set)
    for req, sess in join_requests_to_sessions(read_export(export)):
        if None not in (pair := (req["resource"], req["action"])):
            usage_sets[sess["user_id"]].add(pair)
    actual = collect_records(audits.similar_usage_peers(spark, export))
    assert_peers_are_sound_and_complete(
        actual,
        {user_id: pairs for user_id, pairs in usage_sets.items() if len(pairs) >= 5},
    )


def test_peer_recall_with_many_pairs_below_similarity_threshold(spark):
    rng = random.Random(2)
    usage_sets = {
        user_id: {*range(4), *rng.sample(range(4, 120), 4)} for user_id in range(400)
    }
    requests = [
        make_request(0, token=f"t-{user_id}", resource=str(item), action="")
        for user_id, items in usage_sets.items()
        for item in items
    ]
    sessions_df = make_df(
        spark, "sessions", [session(user_id, user_id) for user_id in usage_sets]
    )
    assert_peers_are_sound_and_complete(
        collect_records(
            peers.find_similar_usage_peers(
                sessions_df, make_df(spark, "access_requests", requests)
            )
        ),
        usage_sets,
        recall=0.95,
    )


def test_candidate_pairs_scale_linearly_with_user_count(spark, monkeypatch):
    def best_peers_spy(pairs_df, *args, original=peers._best_peers):
        candidate_counts[-1] += pairs_df.count()
        return original(pairs_df, *args)

    monkeypatch.setattr(peers, "_best_peers", best_peers_spy)
    candidate_counts = []
    for num_users in (400, 4000):
        sessions_df = spark.range(num_users).selectExpr(
            "id AS user_id", "string(id) AS token"
        )
        requests_df = spark.range(num_users * 12).selectExpr(
            "string(id div 12) AS token",
            "string(pmod(xxhash64(id), 30)) AS resource",
            "'' AS action",
        )
        candidate_counts.append(0)
        peers.find_similar_usage_peers(sessions_df, requests_df)
    assert candidate_counts[0] < candidate_counts[1] < 12 * candidate_counts[0]


def test_mistyped_emails_match_exactly_at_edit_distance_one(spark):
    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            head + inserted + tail[n_deleted:]
            for head, tail in splits
            for inserted in ("", "a", "😀")
            for n_deleted in (0, 1)
        }

    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a😀", repeat=length)
    ]
    stored_emails = texts[::3]
    attempted_emails = texts[1::3] + texts[2::3]
    users = [user(n, email=text) for n, text in enumerate(stored_emails)]
    logs = [
        make_log_row(n, None, None, WRONG_PASSWORD, attempted_email=text)
        for n, text in enumerate(attempted_emails)
    ]
    matches_df = identities.find_mistyped_emails(
        make_df(spark, "users", users), make_df(spark, "login_logs", logs)
    )
    expected = sorted(
        (text, email)
        for text in attempted_emails
        for email in stored_emails
        if email in generate_single_edits(text)
    )
    assert collect_tuples(matches_df, "attempted_email", "email") == expected


def test_right_size_roles_matches_greedy_set_cover(spark, export):
    rows = read_export(export)
    permission_names = {row["id"]: row["name"] for row in rows["permissions"]}
    grants = [
        grant
        for grant in rows["role_permissions"]
        if grant["permission_id"] in permission_names
    ]
    permissions_by_role = {
        role["name"]: {
            permission_names[grant["permission_id"]]
            for grant in grants
            if grant["role_id"] == role["id"]
        }
        for role in rows["access_roles"]
    }
    expected = []
    for user_id, used in get_used_permissions_by_user(rows).items():
        uncovered, step = used, 0
        while gains := {
            role: len(uncovered & granted)
            for role, granted in permissions_by_role.items()
            if uncovered & granted
        }:
            *_, role = min(
                (-Fraction(gain, len(permissions_by_role[role])), -gain, role)
                for role, gain in gains.items()
            )
            uncovered, step = uncovered - permissions_by_role[role], step + 1
            expected.append(
                (
                    user_id,
                    step,
                    role,
                    gains[role],
                    len(permissions_by_role[role] - used),
                )
            )
    assert collect_tuples(audits.right_size_roles(spark, export)) == sorted(expected)


def test_role_mining_covers_all_usage_with_fewer_roles_and_surplus_permissions(
    spark, sample_dir
):
    rows = read_export(sample_dir)
    used_by_user = get_used_permissions_by_user(rows)
    model = ReferenceModel(rows)
    assignments = collect_records(audits.mine_new_roles(spark, sample_dir))
    granted = defaultdict(set)
    for row in assignments:
        granted[row["user_id"]].update(row["permissions"])
        role_permissions, used = set(row["permissions"]), used_by_user[row["user_id"]]
        assert (row["needed"], row["surplus"]) == (
            len(role_permissions & used),
            len(role_permissions - used),
        )
    assert granted.keys() == used_by_user.keys() and all(
        used_by_user[user_id] <= granted[user_id] for user_id in used_by_user
    )
    assert len({row["role"] for row in assignments}) == 32 < len(rows["access_roles"])
    baseline_surplus = sum(
        len(model.held(user_id)) - len(used) for user_id, used in used_by_user.items()
    )
    assert sum(row["surplus"] for row in assignments) < baseline_surplus / 2


def test_role_mining_evaluates_all_pairs_in_large_catalog(spark):
    """Check 110 permissions (5,995 pairs), where user 0 uses all of them and every other user uses one pair."""
    usage = [(0, key) for key in range(110)] + [
        (1 + key // 2, key) for key in range(110)
    ]
    rows = make_admin_records(*range(56)) | {
        "permissions": [
            {"id": key, "name": f"{key:03}", "resource": "r", "action": str(key)}
            for key in range(110)
        ],
        "role_permissions": [
            {"role_id": 1, "permission_id": key} for key in range(110)
        ],
        "access_requests": [
            make_request(0, token=f"t-{user_id}", resource="r", action=str(key))
            for user_id, key in usage
        ],
    }
    tables = make_tables(spark, **rows)
    mined_roles = role_design.mine_roles(
        tables, tables.access_requests, target_roles=55
    )
    assert collect_tuples(mined_roles.catalog, "permissions") == [
        ([f"{key:03}", f"{key + 1:03}"],) for key in range(0, 110, 2)
    ]


def test_frequent_role_bundles_match_brute_force(spark, export):
    rows = read_export(export)
    user_ids = {row["id"] for row in rows["users"]}
    users_by_role = {
        role["name"]: user_ids
        & {
            user_role["user_id"]
            for user_role in rows["user_roles"]
            if user_role["role_id"] == role["id"]
        }
        for role in rows["access_roles"]
    }
    expected, itemsets = [], {(role,): users for role, users in users_by_role.items()}
    while itemsets:
        candidates = {
            (*bundle, role): users & users_by_role[role]
            for bundle, users in itemsets.items()
            for role in users_by_role
            if role > bundle[-1]
        }
        itemsets = {
            bundle: users
            for bundle, users in candidates.items()
            if len(users) >= max(3, len(user_ids) / 200)
        }
        expected += [
            ("|".join(bundle), len(bundle), len(users), len(users) / len(user_ids))
            for bundle, users in itemsets.items()
        ]
    assert collect_tuples(audits.frequent_role_bundles(spark, export)) == sorted(
        expected
    )


def test_distinct_source_estimates(spark, export, tmp_path):
    timestamped_logs = [row for row in read_export(export)["login_logs"] if row["ts"]]

    def assert_close(estimate, column, start_date, end_date):
        exact_count = len(
            {
                row[column]
                for row in timestamped_logs
                if start_date <= row["ts"].date() <= end_date
            }
            - {None}
        )
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)

    actual = collect_records(activity.approx_distinct_sources(spark, export, tmp_path))
    assert {row["day"]: row["row_count"] for row in actual} == Counter(
        row["ts"].date() for row in timestamped_logs
    )
    for row in actual:
        for days in (1, 7):
            start_date = row["day"] - timedelta(days=days - 1)
            assert_close(
                row[f"emails_{days}d"], "attempted_email", start_date, row["day"]
            )
            assert_close(
                row[f"addresses_{days}d"], "ip_address", start_date, row["day"]
            )
    january = date(2024, 1, 1), date(2024, 1, 31)
    merged_df = sketches.estimate_distinct_sources(
        spark.read.parquet(f"{tmp_path}/sketches"), *january
    )
    assert_close(merged_df.first()["emails"], "attempted_email", *january)


def test_token_age_quantiles(spark, export):
    ages_by_resource = defaultdict(dict)
    for req, sess in join_requests_to_sessions(read_export(export)):
        if (
            req["resource"] is not None
            and sess["created_at"]
            and sess["created_at"] <= req["ts"]
        ):
            age = req["ts"] - sess["created_at"]
            ages_by_resource[req["resource"]][req["request_id"]] = age // timedelta(
                seconds=1
            )
    actual = collect_records(activity.approx_token_age_quantiles(spark, export))
    assert sorted(row["resource"] for row in actual) == sorted(ages_by_resource)
    for row in actual:
        ages = list(ages_by_resource[row["resource"]].values())
        assert (row["requests"], row["max_age"]) == (len(ages), max(ages))
        for probability, value in {
            0.5: row["p50"],
            0.9: row["p90"],
            0.99: row["p99"],
        }.items():
            assert value in ages
            assert sum(age < value for age in ages) <= (probability + 0.005) * len(ages)
            assert sum(age <= value for age in ages) >= (probability - 0.005) * len(
                ages
            )


def test_revocation_bloom_filter_is_compact_with_no_false_negatives(
    spark, export, tmp_path
):
    rows = read_export(export)
    revoked = {row["token"] for row in rows["sessions"] if not row["active"]}
    request_counts = Counter(
        token
        for _, token in {
            (row["request_id"], row["token"]) for row in rows["access_requests"]
        }
        if token
    )
    actual = collect_records(security.revoked_token_filter(spark, export, tmp_path))
    assert {row["token"]: row["requests"] for row in actual} == request_counts
    flagged = {row["token"] for row in actual if row["maybe_revoked"]}
    assert flagged >= revoked & request_counts.keys()
    assert len(flagged - revoked) <= 0.01 * len(request_counts.keys() - revoked) + 3
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir())
        <= 2 * len(revoked) + 1024
    )


def test_revocation_bloom_filter_with_many_shards(spark, tmp_path):
    sessions_df = spark.range(200_000).selectExpr(
        "string(id) AS token", "id >= 100000 AS active"
    )
    bloom_df = revocation.save_bloom_filter(
        revocation.build_bloom_filter(sessions_df), f"{tmp_path}/filter"
    )
    flagged_counts = dict(
        collect_tuples(
            revocation.screen_tokens(bloom_df, sessions_df)
            .where("maybe_revoked")
            .groupBy("active")
            .count()
        )
    )
    assert (
        bloom_df.count() > 10
        and flagged_counts[False] == 100_000
        and flagged_counts[True] < 300
    )
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir()) <= 200_000
    )
