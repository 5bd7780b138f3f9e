"""Test that skew-resistant operations return exact results and split hot keys across tasks."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from doorward.operators.rows import nullify_foreign_key
from doorward.operators.sql_functions import (
    register_permission_check,
    register_token_check,
)
from doorward.plans.components import connected_components
from doorward.plans.groups import count_by, first_per_key, last_per_key
from doorward.plans.joins import lookup_join, salted_lookup_join
from doorward.plans.lineage import materialize
from doorward.plans.ordered import (
    RANGE_ID_COLUMN,
    number_rows,
    partition_by_range,
    with_preceding_aggregates,
)
from doorward.sources.literals import create_literal_df
from tests.support import make_admin_records, make_tables, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a 30,000-row DataFrame in which half the rows have key 0."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )


@pytest.fixture
def eager_to_split(settings):
    """Disable automatic broadcast joins and lower the AQE skew thresholds so small tables reach them."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


def test_lookup_join_uses_skew_join_between_two_aggregations(
    skewed, eager_to_split, capsys
):
    joined_df = lookup_join(skewed, count_by(skewed, ["key"], "copies"), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max(col("id") + col("copies")))
    assert len(result_df.collect()) == 15_001
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "call",
    [
        "is_token_valid(concat('t-', key), TIMESTAMP_NTZ '2024-01-30')",
        "user_has_permission(key, resource, 'read')",
    ],
)
def test_sql_functions_use_skew_joins_on_raw_requests(
    spark, skewed, eager_to_split, capsys, call
):
    tables = make_tables(spark, **make_admin_records(*range(100)))
    register_token_check(tables)
    register_permission_check(tables)
    result_df = skewed.selectExpr(
        "*", "IF(id < 0, '', 'users') AS resource"
    ).selectExpr("id", f"{call} AS passed")
    assert sum(row.passed for row in result_df.collect()) == 15_050
    result_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    outer_joins = re.findall(r"Join(\S*) .*LeftOuter", plan)
    assert outer_joins and set(outer_joins) == {"(skew=true)"}
    assert "Generate" not in plan


def test_lookup_join_matches_narrower_key_types_but_not_null_keys(spark):
    df = create_literal_df(spark, [(1,), (None,)], "key int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert collect_tuples(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]


def test_salted_lookup_join_distributes_hot_key_and_matches_left_join(spark, skewed):
    lookup_df = spark.range(0, 30_000, 3).selectExpr(
        "id AS key", "string(id) AS answer"
    )
    joined_df = salted_lookup_join(skewed, lookup_df, ["key"], rows_per_task=2000)
    result = collect_tuples(
        joined_df.withColumn("task", spark_partition_id()), "id", "answer", "task"
    )
    assert [row[:2] for row in result] == collect_tuples(
        skewed.join(lookup_df, "key", "left"), "id", "answer"
    )
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 4000


def test_nullify_foreign_key_preserves_partition_and_order_of_unaffected_rows(
    spark, skewed, eager_to_split
):
    df = skewed.withColumn("read_by", spark_partition_id())
    result = (
        nullify_foreign_key(df, "key", spark.range(0, 2000))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    unaffected_rows = [row for row in result if row.key is not None]
    assert len(result) == 30_000 and [row.key for row in unaffected_rows] == list(
        range(2001, 30_000, 2)
    )
    assert all(row.task == row.read_by for row in unaffected_rows)


def test_range_partitions_stay_balanced_with_skewed_key(skewed, many_slices):
    sizes = collect_tuples(
        count_by(partition_by_range(skewed, ["key", "id"]), [RANGE_ID_COLUMN], "size"),
        "size",
    )
    assert len(sizes) == 8 and max(sizes) < (6000,)


def test_rows_are_numbered_consecutively_across_partitions(spark, many_slices):
    values = random.Random(1).sample(range(-(2**61), 2**61), 500)
    numbered_df = number_rows(
        create_literal_df(spark, zip(values), "value bigint"),
        ["value"],
        "number",
        start=2**40,
    )
    assert collect_tuples(numbered_df, "number", "value") == list(
        enumerate(sorted(values), 2**40)
    )


@search(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.none() | st.integers(-9, 9)),
        min_size=20,
        max_size=60,
    )
)
def test_running_aggregates_carry_across_partitions(spark, many_slices, records):
    expected, totals, latest = [], Counter(), {}
    for position, (key, value) in enumerate(records):
        expected.append((position, totals[key], latest.get(key)))
        if value is not None:
            totals[key] += value
            latest[key] = value
    df = create_literal_df(
        spark,
        [(position, *record) for position, record in enumerate(records)],
        "place int, key int, value int",
    )
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        ["place"],
        totals={"total": col("value")},
        latest={"last": col("value")},
    )
    assert collect_tuples(result_df, "place", "total", "last") == expected


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = create_literal_df(
        spark,
        [(1, None, "undated"), (1, 5, "old"), (1, 9, "new")],
        "key int, at int, label string",
    )
    assert collect_tuples(first_per_key(df, ["key"], ["at"]), "label") == [("undated",)]
    assert collect_tuples(last_per_key(df, ["key"], ["at"]), "label") == [("new",)]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    edges_df = create_literal_df(
        spark, [*chain, *star, *star, (5000, 5000), (-2, -1)], "a bigint, b bigint"
    )
    components_df = connected_components(edges_df)
    summary_df = components_df.groupBy("component").agg(
        F.min("node").alias("low"), count("*").alias("size")
    )
    assert collect_tuples(summary_df, "low", "size") == [(-2, 2), (0, 301), (1000, 100)]


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
