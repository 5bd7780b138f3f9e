"""Test the data that jobs persist, beyond their return values. All passwords here are fake."""

import json
from datetime import timedelta
from pathlib import Path
from uuid import UUID

import pytest

from doorward import Folders, Tables, open_tables
from doorward.jobs import accounts, catalog, quality, reports, serving, sessions
from doorward.operators import constraints, policy, rows
from doorward.schema import ACCOUNT_IMPORTS, STORED_SPECS
from doorward.sources.documents import save_documents
from doorward.sources.literals import create_literal_df
from tests.one_at_a_time import ReferenceModel, get_ordered_requests
from tests.support import (
    BASE_TIME,
    make_admin_records,
    read_all_text,
    make_df,
    to_multiset,
    collect_records,
    make_request,
    make_tables,
    collect_tuples,
    user,
    write_export,
)


def make_registration(request_id, email):
    return make_request(
        request_id, body=json.dumps({"email": email, "password": "made-up-new"})
    )


def test_decodes_request_bodies_from_json_files_and_quarantines_malformed_ones(
    spark, awkward_dir, awkward_tables, tmp_path
):
    save_documents(awkward_tables.registrations, f"{tmp_path}/registrations.json")
    decoded = collect_records(
        accounts.decode_request_bodies(spark, tmp_path, tmp_path / "out")
    )
    assert to_multiset(decoded) == to_multiset(
        collect_records(accounts.decode_request_bodies(spark, awkward_dir))
    )
    quarantined = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "request_id"
    )
    assert quarantined == sorted(
        (row["request_id"],) for row in decoded if not row["readable"]
    )
    assert "made-up-" not in read_all_text(tmp_path / "out")


def test_deleted_account_id_is_never_reused(spark, tmp_path):
    calls = [make_request(1, token="t-1", endpoint="delete_user", target_id=50)]
    export_dir = write_export(
        tmp_path / "export",
        make_admin_records(1, 50)
        | {"api_calls": calls, "registrations": [make_registration(2, "a@b")]},
    )
    accounts.delete_users(spark, export_dir, tmp_path / "deleted")
    registered_df = accounts.register_users(
        spark, Folders(state=f"{tmp_path}/deleted", requests=export_dir)
    )
    assert collect_tuples(registered_df, "user_id") == [(51,)]


def test_returned_tokens_match_stored_tokens(spark, awkward, awkward_dir, tmp_path):
    result = collect_records(
        sessions.sessions_after_traffic(spark, awkward_dir, tmp_path)
    )
    issued = {row["source_id"]: row for row in result if row["origin"] == "issued"}
    logged_in_df = spark.read.parquet(f"{tmp_path}/outcomes").where(
        "outcome = 'logged_in'"
    )
    assert dict(collect_tuples(logged_in_df, "request_id", "token")) == {
        request_id: row["token"] for request_id, row in issued.items()
    }
    assert len({row["session_id"] for row in result}) == len(result)
    assert min(row["session_id"] for row in issued.values()) > max(
        row["id"] for row in awkward["sessions"]
    )
    assert {UUID(row["token"]).version for row in issued.values()} == {4}
    assert {row["expires_at"] - row["created_at"] for row in issued.values()} == {
        timedelta(hours=24)
    }

    reference = ReferenceModel(awkward)
    reference.answer_batch(get_ordered_requests(awkward, ["logout"]))
    stored = {
        row["session_id"]: row["active"] for row in result if row["origin"] == "stored"
    }
    assert stored == {row["id"]: row["active"] for row in reference.tables["sessions"]}
    attempts = get_ordered_requests(awkward, ["login"])
    assert set(issued) == {
        row["request_id"] for row in attempts if reference.answer(row)[0] == "logged_in"
    }


def test_audit_log_append_skips_duplicates_and_preserves_existing_files(
    spark, awkward, awkward_dir, tmp_path
):
    log_dir = tmp_path / "log"
    partial_dir = write_export(
        tmp_path / "half", awkward | {"login_attempts": awkward["login_attempts"][::2]}
    )
    partial_result = collect_records(
        sessions.append_audit_log(spark, partial_dir, str(log_dir))
    )
    original_files = {path: path.read_bytes() for path in log_dir.rglob("*.parquet")}
    # The next append must not publish uncommitted files left by a killed Spark writer.
    stale_task_dir = log_dir / "_temporary" / "0" / "task_0_0_m_0" / "day=2024-01-30"
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "stale.parquet").write_bytes(next(iter(original_files.values())))
    full_result = collect_records(
        sessions.append_audit_log(spark, awkward_dir, str(log_dir))
    )

    assert to_multiset(partial_result) < to_multiset(full_result)
    assert all(path.read_bytes() == content for path, content in original_files.items())
    ids = collect_tuples(spark.read.parquet(str(log_dir)), "id")
    assert len(set(ids)) == len(ids) == len(awkward["login_logs"]) + len(full_result)
    assert len({(row["source"], row["request_id"]) for row in full_result}) == len(
        full_result
    )
    assert (log_dir / "day=2024-01-30").is_dir() and (log_dir / "day=undated").is_dir()


def test_account_import_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = collect_records(
        accounts.import_accounts(spark, awkward_dir, tmp_path / "once")
    )
    validation_errors = sorted(
        (row["line_id"], row["outcome"])
        for row in first_result
        if row["outcome"] in ("missing_field", "too_long", "bad_email")
    )
    assert (
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/once/quarantine"), "line_id", "reason"
        )
        == validation_errors
    )

    accounts.import_accounts(
        spark,
        Folders(state=f"{tmp_path}/once", requests=awkward_dir),
        tmp_path / "twice",
    )
    first_run, second_run = (
        open_tables(spark, tmp_path / name) for name in ("once", "twice")
    )
    assert collect_tuples(second_run.users) == collect_tuples(
        first_run.users
    ) and collect_tuples(second_run.user_roles) == collect_tuples(first_run.user_roles)


def test_policy_install_is_idempotent_and_new_ids_skip_orphaned_foreign_keys(
    spark, tmp_path
):
    export_dir = write_export(
        tmp_path / "export", {"role_permissions": [{"role_id": 8, "permission_id": 20}]}
    )
    assert (
        collect_tuples(
            catalog.install_access_policy(spark, export_dir, tmp_path / "once"),
            "is_new",
        )
        == [(True,)] * 12
    )
    assert (
        collect_tuples(
            catalog.install_access_policy(spark, tmp_path / "once"), "is_new"
        )
        == [(False,)] * 12
    )
    installed = open_tables(spark, tmp_path / "once")
    assert collect_tuples(installed.access_roles, "id", "name") == [
        (9, "admin"),
        (10, "moderator"),
        (11, "user"),
    ]
    assert collect_tuples(installed.permissions, "id") == [(n,) for n in range(21, 27)]


def test_policy_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="resource and action"):
        policy.Policy(
            [], [("a", "docs", "read", None), ("b", "docs", "read", None)], {}
        )


def test_deleting_role_or_permission_cascades_to_link_tables(spark):
    tables = make_tables(spark, **make_admin_records(1))
    without_role = tables.apply(
        policy.delete_catalog_entries(tables, "access_roles", "name = 'admin'")
    )
    assert collect_tuples(without_role.access_roles, "name") == [("user",)]
    assert without_role.user_roles.isEmpty() and without_role.role_permissions.isEmpty()
    without_permission = tables.apply(
        policy.delete_catalog_entries(tables, "permissions", "action <> 'read'")
    )
    assert (
        collect_tuples(without_permission.role_permissions) == [(1, 1)]
        and without_permission.user_roles.count() == 1
    )


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    tables = Tables.of(users=make_df(spark, "users", [user(5)]))
    new_users_df = create_literal_df(
        spark,
        [("b@x", "h", None), ("a@x", "h", None)],
        "email string, password_hash string, updated_at timestamp_ntz",
    )
    updated_tables = tables.apply(
        rows.append_rows(tables, "users", new_users_df, ["email"], BASE_TIME)
    )
    inserted_rows = collect_tuples(
        updated_tables.users.where("id > 5"),
        "id",
        "email",
        "active",
        "created_at",
        "updated_at",
    )
    assert inserted_rows == [
        (6, "a@x", True, BASE_TIME, None),
        (7, "b@x", True, BASE_TIME, None),
    ]
    assert updated_tables.last_id("users") == 7


def test_responses_are_nested_json_with_nulls_and_without_hashes(spark, tmp_path):
    calls = [
        make_request(1, token="t-1", endpoint="profile"),
        make_request(2, token=None, endpoint="profile"),
    ]
    serving.serve_profiles(
        spark,
        write_export(tmp_path / "export", make_admin_records(1) | {"api_calls": calls}),
        tmp_path / "out",
    )
    lines = [
        line
        for path in (tmp_path / "out" / "responses").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    expected_user = {
        "id": 1,
        "email": "u1@x.example",
        "last_name": None,
        "first_name": None,
        "active": True,
        "created_at": None,
    }
    assert [json.loads(line) for line in sorted(lines)] == [
        {
            "request_id": 1,
            "outcome": "ok",
            "status": 200,
            "user_id": 1,
            "user": expected_user | {"roles": ["admin"]},
        },
        {
            "request_id": 2,
            "outcome": "missing_token",
            "status": 401,
            "user_id": None,
            "user": None,
        },
    ]


def test_report_run_preserves_sort_order_and_reruns_only_incomplete_reports(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="stopped"):
        patcher.setattr(
            reports.reports,
            "users_per_role",
            lambda _: spark.sql("SELECT int(raise_error('stopped')) AS n"),
        )
        reports.run_access_reports(spark, awkward_dir, tmp_path)
    completed_files = set(tmp_path.glob("[!_]*/*.parquet"))
    assert len({path.parent for path in completed_files}) == 4
    assert reports.run_access_reports(spark, awkward_dir, tmp_path).count() == 5
    assert {
        path.parent.name
        for path in set(tmp_path.glob("[!_]*/*.parquet")) ^ completed_files
    } == {"users_per_role"}

    def read_in_file_order(report, *columns):
        (path,) = Path(tmp_path, report).glob("*.parquet")
        return [
            tuple(row)
            for row in spark.read.parquet(str(path)).select(*columns).collect()
        ]

    for report, columns, descending in [
        ("effective_permissions", ["user_id", "resource", "action"], False),
        ("users_per_role", ["user_count"], True),
        ("failed_logins_per_day", ["day"], True),
    ]:
        assert (stored := read_in_file_order(report, *columns)) == sorted(
            stored, reverse=descending
        )


def test_constraint_report_matches_individual_checks(
    spark, awkward, awkward_dir, awkward_tables, tmp_path
):
    summary = {
        row["table_name"]: row
        for row in collect_records(
            quality.constraint_report(spark, awkward_dir, tmp_path)
        )
    }
    checks = {
        "null_rows": constraints.check_not_null,
        "long_rows": constraints.check_lengths,
        "malformed_rows": constraints.check_email_format,
        "orphan_rows": constraints.check_references,
    }
    violations_by_metric = {
        metric: collect_tuples(check(awkward_tables), "table_name", "rule", "row_key")
        for metric, check in checks.items()
    }
    stored_violations = collect_tuples(
        spark.read.parquet(f"{tmp_path}/violations").where("rule NOT LIKE 'unique:%'")
    )
    assert stored_violations == sorted(
        row for violations in violations_by_metric.values() for row in violations
    )

    for spec in (*STORED_SPECS, ACCOUNT_IMPORTS):
        table = awkward[spec.name]
        keys = [":".join(str(row[column]) for column in spec.key) for row in table]
        invalid_by_metric = {
            metric: {
                n
                for n, key in enumerate(keys)
                if any(
                    (spec.name, key) == (name, row_key)
                    for name, _, row_key in violations
                )
            }
            for metric, violations in violations_by_metric.items()
        }
        unique_key_values = [
            [tuple(row[column] for column in key) for row in table]
            for key in spec.unique
        ]
        invalid_by_metric["duplicate_rows"] = {
            n
            for values in unique_key_values
            for n, value in enumerate(values)
            if None not in value and values.count(value) > 1
        }
        invalid_indices = set().union(*invalid_by_metric.values())
        counts = {metric: len(indices) for metric, indices in invalid_by_metric.items()}
        assert summary[spec.name] == {
            "table_name": spec.name,
            "row_count": len(table),
            **counts,
            "bad_rows": len(invalid_indices),
            "passed": not invalid_indices,
        }
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{spec.name}").drop(
            "broken_rules"
        )
        assert to_multiset(collect_records(quarantined_df)) == to_multiset(
            table[n] for n in invalid_indices
        )
