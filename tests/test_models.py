"""Test model accuracy on held-out data, absence of data leakage, and handling of edge-case rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import log2

import numpy as np
import pandas as pd
import pytest

from doorward.jobs import models
from doorward.models import load_forecast, login_risk
from tests.support import (
    LOGIN,
    at,
    make_df,
    make_log_row,
    read_export,
    collect_records,
    collect_tuples,
    user,
    write_export,
)


def area_under_roc(rows, label_col):
    scored = pd.DataFrame(rows)
    positives = scored[label_col].sum()
    rank_sum = scored["risk"].rank()[scored[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )


def logins(tables):
    return [
        row
        for row in tables["login_logs"]
        if row["success"] and row["message"] == LOGIN and row["ts"]
    ]


def flip_outcomes(tables, since):
    """Return the tables with the outcome of every login attempt at or after `since` inverted."""
    flipped = [
        (
            row | {"success": not row["success"], "message": LOGIN}
            if row["ts"]
            and row["ts"] >= since
            and (row["message"] == LOGIN or not row["success"])
            else row
        )
        for row in tables["login_logs"]
    ]
    return tables | {"login_logs": flipped}


def test_failure_risk_is_accurate_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path, monkeypatch
):
    scored = collect_records(models.predict_login_failure(spark, sample_dir, tmp_path))
    attempts = [
        row
        for row in read_export(sample_dir)["login_logs"]
        if not row["success"] or row["message"] == LOGIN
    ]
    held_out = [
        row for row in attempts if row["ts"] and row["ts"] >= datetime(2024, 1, 15)
    ]
    assert sorted((row["log_id"], row["failed"]) for row in scored) == sorted(
        (row["id"], not row["success"]) for row in held_out
    )
    assert area_under_roc(scored, "failed") >= 0.75

    monkeypatch.setattr(login_risk, "fit_failure_model", None)
    rescored_df = models.predict_login_failure(spark, sample_dir, tmp_path)
    assert collect_tuples(rescored_df, "log_id", "risk") == sorted(
        (row["log_id"], row["risk"]) for row in scored
    )


def test_dormancy_risk_is_accurate(spark, sample_dir):
    tables = read_export(sample_dir)
    cutoff = datetime(2024, 1, 9)
    eligible_ids = {row["user_id"] for row in logins(tables) if row["ts"] < cutoff} & {
        row["id"] for row in tables["users"]
    }
    retained_ids = {
        row["user_id"]
        for row in logins(tables)
        if cutoff <= row["ts"] < datetime(2024, 1, 30)
    }
    scored = collect_records(models.predict_dormancy(spark, sample_dir))
    expected = sorted(
        (user_id, user_id not in retained_ids) for user_id in eligible_ids
    )
    assert sorted((row["user_id"], row["went_dormant"]) for row in scored) == expected
    assert area_under_roc(scored, "went_dormant") >= 0.7


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    start = datetime(2024, 1, 23)
    hourly_counts = Counter(
        (row["ts"] - start) // timedelta(hours=1)
        for row in logins(read_export(sample_dir))
    )
    result = collect_tuples(models.forecast_login_load(spark, sample_dir))
    assert [row[:2] for row in result] == [
        (start + timedelta(hours=hour), hourly_counts[hour]) for hour in range(168)
    ]
    baseline = sum(hourly_counts[hour] for hour in range(-28 * 24, 0)) / (28 * 24)
    error = sum(abs(actual - forecast) for _, actual, forecast in result)
    assert error <= 0.85 * sum(abs(actual - baseline) for _, actual, _ in result)


def test_forecast_uses_ten_weeks_of_login_history(spark):
    logs = [
        make_log_row(1, 1, at(weeks=-10, hours=5)),
        make_log_row(2, 1, at(microseconds=-1)),
        make_log_row(3, 1, at(0)),
    ]
    result = collect_tuples(
        load_forecast.forecast_login_load(make_df(spark, "login_logs", logs), at(0))
    )
    assert [hour for hour, (_, actual, _) in enumerate(result) if actual] == [0]
    assert result[167][2] > result[5][2] > result[6][2] == 0


@pytest.mark.parametrize(
    ("job", "since", "columns"),
    [
        (models.predict_login_failure, datetime(2024, 1, 30), ("log_id", "risk")),
        (models.predict_dormancy, datetime(2024, 1, 9), ("user_id", "risk")),
        (models.forecast_login_load, datetime(2024, 1, 23), ("hour_start", "forecast")),
    ],
)
def test_predictions_on_edge_cases_do_not_leak_future_data(
    spark, awkward, awkward_dir, tmp_path, job, since, columns
):
    modified_dir = write_export(tmp_path, flip_outcomes(awkward, since))
    original, modified = (
        dict(collect_tuples(job(spark, input_dir), *columns))
        for input_dir in (awkward_dir, modified_dir)
    )
    assert original and min(original.values()) >= 0
    assert modified == pytest.approx(original)


def test_clusters_are_compact_and_saved_profiles_match_centroids(
    spark, sample_dir, tmp_path
):
    tables = read_export(sample_dir)
    resources = sorted({row["resource"] for row in tables["permissions"]})
    user_id_by_token = {row["token"]: row["user_id"] for row in tables["sessions"]}
    request_counts = defaultdict(lambda: np.zeros(len(resources)))
    for row in {row["request_id"]: row for row in tables["access_requests"]}.values():
        if row["token"] in user_id_by_token and row["resource"] in resources:
            request_counts[user_id_by_token[row["token"]]][
                resources.index(row["resource"])
            ] += 1

    result = collect_tuples(models.cluster_users_by_usage(spark, sample_dir, tmp_path))
    expected = sorted(
        (user_id, counts.sum(), resources[counts.argmax()])
        for user_id, counts in request_counts.items()
        if counts.sum() >= 10
    )
    assert [row[:3] for row in result] == expected
    features = np.array(
        [
            request_counts[user_id] / total_requests
            for user_id, total_requests, *_ in result
        ]
    )
    labels = np.array([cluster for *_, cluster in result])
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    for row in collect_records(spark.read.parquet(f"{tmp_path}/profiles")):
        assert row["mean_share"] == pytest.approx(
            centroids[row["cluster"], resources.index(row["resource"])]
        )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, awkward_dir):
    result = collect_records(
        models.cluster_users_by_usage(spark, awkward_dir, clusters=100)
    )
    assert 0 < len(result) < 100 and all(0 <= row["cluster"] < 100 for row in result)


def get_non_default_roles(tables):
    """Return each stored user's non-default role assignments, oldest first."""
    role_names = {
        row["id"]: row["name"]
        for row in tables["access_roles"]
        if row["name"] != "user"
    }
    roles_by_user = {row["id"]: [] for row in tables["users"]}
    for link in sorted(
        tables["user_roles"],
        key=lambda link: (link["assigned_at"] or datetime.min, link["role_id"]),
    ):
        if link["user_id"] in roles_by_user and link["role_id"] in role_names:
            roles_by_user[link["user_id"]].append(
                link | {"name": role_names[link["role_id"]]}
            )
    return roles_by_user


def test_role_recommendations_meet_hit_rate_on_held_out_roles(spark, sample_dir):
    roles_by_user = {
        user_id: [link["name"] for link in links]
        for user_id, links in get_non_default_roles(read_export(sample_dir)).items()
    }
    result = collect_records(models.recommend_roles(spark, sample_dir))
    assert sorted(row["user_id"] for row in result) == sorted(
        user_id for user_id, names in roles_by_user.items() if len(names) > 1
    )
    for row in result:
        *training_roles, held_out_role = roles_by_user[row["user_id"]]
        assert (row["hidden_role"], row["hit"]) == (
            held_out_role,
            held_out_role in row["suggestions"],
        )
        assert len(set(row["suggestions"]) - {"user", *training_roles}) == 3
    assert np.mean([row["hit"] for row in result]) >= 0.55


def test_role_recommendations_do_not_leak_held_out_roles(
    spark, awkward, awkward_dir, tmp_path
):
    held_out = {
        (user_id, links[-1]["role_id"])
        for user_id, links in get_non_default_roles(awkward).items()
        if len(links) > 1
    }
    (idle_role_id,) = [
        row["id"] for row in awkward["access_roles"] if row["name"] == "idle"
    ]
    modified_links = [
        (
            link | {"role_id": idle_role_id, "assigned_at": at(days=9)}
            if (link["user_id"], link["role_id"]) in held_out
            else link
        )
        for link in awkward["user_roles"]
    ]
    modified_dir = write_export(tmp_path, awkward | {"user_roles": modified_links})
    original, modified = (
        collect_tuples(
            models.recommend_roles(spark, input_dir), "user_id", "suggestions"
        )
        for input_dir in (awkward_dir, modified_dir)
    )
    assert original and modified == original


def test_login_anomalous_in_every_feature_scores_highest(spark):
    history = [
        make_log_row(
            day, 1, at(days=day), ip_address="192.0.2.1", user_agent=f"desk/{day}"
        )
        for day in range(15)
    ]
    new_logins = [
        make_log_row(20, 1, at(days=20), ip_address="192.0.2.9", user_agent="desk/1"),
        make_log_row(
            21, 1, at(days=20, hours=-9), ip_address="192.0.2.9", user_agent="script/1"
        ),
        make_log_row(22, 1, at(days=20), ip_address=None, user_agent=""),
        make_log_row(23, 2, at(days=20), ip_address="192.0.2.9"),
        make_log_row(24, None, at(days=20)),
        make_log_row(25, 1, None),
    ]
    scored_df = login_risk.score_unusual_logins(
        make_df(spark, "login_logs", history + new_logins),
        make_df(spark, "users", [user(1)]),
    )
    expected = dict.fromkeys([*range(15), 22, 23], 0) | {
        20: log2(16),
        21: 3 * log2(16),
        24: None,
        25: None,
    }
    assert dict(collect_tuples(scored_df, "log_id", "score")) == pytest.approx(expected)


def test_time_of_day_score_uses_circular_distance(spark):
    history = [
        make_log_row(day, 1, datetime(2024, 1, 1 + day, 0, 1)) for day in range(15)
    ]
    new_logins = [
        make_log_row(100 + hours, 1, datetime(2024, 1, 20, 23 - hours, 59))
        for hours in (0, 2, 3, 11)
    ]
    scored_df = login_risk.score_unusual_logins(
        make_df(spark, "login_logs", history + new_logins), make_df(spark, "users", [])
    )
    two_minutes, two_hours, three_hours, eleven_hours = (
        bits for _, bits in collect_tuples(scored_df, "log_id", "time_surprise")[15:]
    )
    assert (
        two_minutes == 0
        and 1 < two_hours < three_hours < eleven_hours == pytest.approx(4)
    )
