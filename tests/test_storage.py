"""Test snapshots, schema validation, database transfers and the CLI. All credentials here are fake."""

import json
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorward import Changes, Folders, Snapshot, cli, open_tables
from doorward.jobs import accounts, reports, sessions
from doorward.sources import files, snapshots
from doorward.sources.parquet import SchemaError
from tests.support import (
    WRONG_PASSWORD,
    make_admin_records,
    make_arrow_table,
    at,
    make_df,
    make_log_row,
    make_request,
    collect_tuples,
    user,
    write_export,
)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda users: users.drop_columns("active"),
            "active should be boolean but is missing",
        ),
        (
            lambda users: users.set_column(0, "id", pa.array(["1"])),
            "id should be bigint but is string",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, tmp_path, damage, complaint
):
    pq.write_table(
        damage(make_arrow_table("users", [user(1)])), tmp_path / "users.parquet"
    )
    with pytest.raises(SchemaError, match=complaint):
        reports.count_users(spark, tmp_path)


def test_published_snapshot_is_never_overwritten(spark, tmp_path):
    base_snapshot = Snapshot.open(
        spark, write_export(tmp_path / "export", make_admin_records(1))
    )
    for user_id in (2, 3):
        published = base_snapshot.publish(
            Changes(appended={"users": make_df(spark, "users", [user(user_id)])}),
            f"{tmp_path}/next",
        )
    assert collect_tuples(published.tables.users, "id") == [(1,), (2,)]
    assert published.parts["sessions"] == base_snapshot.parts["sessions"]


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 3)
    snapshot = Snapshot.open(
        spark, write_export(tmp_path / "export", make_admin_records(1))
    )
    for user_id in range(2, 7):
        snapshot = snapshot.publish(
            Changes(appended={"users": make_df(spark, "users", [user(user_id)])}),
            f"{tmp_path}/{user_id}",
        )
    assert collect_tuples(snapshot.tables.users, "id") == [(n,) for n in range(1, 7)]
    assert len(snapshot.parts["users"]) == 3 and snapshot.last_ids == {"users": 6}


def test_output_directory_cannot_be_reused_with_different_settings(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", {})
    reports.run_access_reports(spark, export_dir, tmp_path / "out")
    with pytest.raises(FileExistsError, match="another run"):
        reports.run_access_reports(
            spark, export_dir, tmp_path / "out", clock=datetime(2025, 1, 1)
        )


def test_failed_write_leaves_no_output(spark, tmp_path):
    def write_then_interrupt(path):
        spark.range(3).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        files.write_once(spark, f"{tmp_path}/table", write_then_interrupt)
    assert files.list_names(spark, str(tmp_path)) == []


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path):
    clock = "2023-11-06T00:00:00"
    cli.main(
        [
            "failed_logins_per_day",
            "--input",
            awkward_dir,
            "--clock",
            clock,
            "--days",
            "1",
            "--result",
            f"{tmp_path}/r",
        ]
    )
    expected_df = reports.failed_logins_per_day(
        spark, awkward_dir, datetime.fromisoformat(clock), 1
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/r")) == collect_tuples(
        expected_df
    )


def test_scratch_scope_removes_only_files_created_in_scope(spark):
    def write_scratch():
        return files.write_scratch(spark, spark.range(1).write.parquet)

    unscoped_path = write_scratch()
    with files.scratch_scope(spark):
        scoped_path = write_scratch()
    assert files.exists(spark, unscoped_path) and not files.exists(spark, scoped_path)


def test_cli_reads_policy_from_file(spark, tmp_path):
    policy = {
        "roles": [["ops", None]],
        "permissions": [["run", "jobs", "run", None]],
        "grants": {"ops": ["*"]},
    }
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    path_args = [
        "--input",
        write_export(tmp_path / "export", {}),
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(
        ["install_access_policy", *path_args, "--policy", f"{tmp_path}/policy.json"]
    )
    assert collect_tuples(open_tables(spark, tmp_path / "out").role_permissions) == [
        (1, 1)
    ]


def test_jobs_hash_and_verify_scrypt_passwords_by_default(spark, tmp_path):
    registration = make_request(
        1, body=json.dumps({"email": "a@b", "password": "made-up-new"})
    )
    attempt = make_request(2, email="a@b", password="made-up-new")
    export_dir = write_export(
        tmp_path / "export",
        {"registrations": [registration], "login_attempts": [attempt]},
    )
    assert (
        accounts.hash_passwords(spark, export_dir)
        .first()["password_hash"]
        .startswith("scrypt$")
    )
    accounts.register_users(spark, export_dir, f"{tmp_path}/next")
    assert (
        open_tables(spark, tmp_path / "next")
        .users.first()["password_hash"]
        .startswith("scrypt$")
    )
    assert collect_tuples(
        sessions.process_logins(spark, Folders(f"{tmp_path}/next", export_dir)),
        "outcome",
    ) == [("logged_in",)]


@pytest.fixture
def one_deletion(tmp_path):
    """Write an export where account 1 deletes account 2, which has recent, old and null-timestamp failed logins."""
    failures = [
        make_log_row(n, 2, ts, WRONG_PASSWORD)
        for n, ts in enumerate([at(0), at(days=-20), None], 7)
    ]
    calls = [make_request(1, token="t-1", endpoint="delete_user", target_id=2)]
    return write_export(
        tmp_path / "export",
        make_admin_records(1, 2) | {"login_logs": failures, "api_calls": calls},
    )


@pytest.mark.parametrize("job", [accounts.delete_users])
def test_failed_logins_report_prunes_old_snapshot_partitions(
    spark, one_deletion, tmp_path, capsys, job
):
    job(spark, one_deletion, tmp_path / "next")
    assert open_tables(spark, tmp_path / "next").login_logs.count() == 3
    for path in (tmp_path / "next/login_logs/day=2024-01-10").glob("*.parquet"):
        path.write_text("deliberately corrupted, to show that it is not read")
    report_df = reports.failed_logins_per_day(spark, tmp_path / "next")
    assert collect_tuples(report_df) == [(at(0).date(), 1)]
    report_df.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-23", capsys.readouterr().out)


def peek_next_id(spark, database, table_name):
    peek_expr = (
        f"SYSCS_UTIL.SYSCS_PEEK_AT_SEQUENCE('APP', '{table_name.upper()}_ID_SEQ')"
    )
    return spark.read.jdbc(
        database.url, f"(SELECT {peek_expr} AS upcoming FROM SYSIBM.SYSDUMMY1) counter"
    ).first()[0]
