"""Detection of emails that differ only by case or by a typo."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    concat,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    sequence,
    substr,
    trim,
    xxhash64,
)

from doorward.analytics.activity import filter_valid_logins
from doorward.functions.log_events import is_failure
from doorward.functions.text import ascii_lower
from doorward.plans.groups import count_by
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize


def find_email_case_duplicates(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Find accounts whose emails differ only in case. `keep_id` is chosen by latest login, then by lowest id."""
    normalized = users.select(
        col("id").alias("user_id"), "email", ascii_lower("email").alias("folded_email")
    )
    duplicate_groups = count_by(normalized, ["folded_email"], "group_size").where(
        "group_size > 1"
    )
    duplicates = materialize(
        lookup_join(normalized, duplicate_groups, ["folded_email"], "inner")
    )
    logins = lookup_join(
        filter_valid_logins(logs),
        duplicates.select("user_id"),
        ["user_id"],
        "left_semi",
    )
    with_last_login = materialize(
        duplicates.join(
            logins.groupBy("user_id").agg(F.max("ts").alias("last_login")),
            "user_id",
            "left",
        )
    )
    canonical_ids = with_last_login.groupBy("folded_email").agg(
        expr("max_by(user_id, struct(last_login, ~user_id)) AS keep_id")
    )
    return lookup_join(
        with_last_login, canonical_ids, ["folded_email"], "inner"
    ).select("user_id", "email", "folded_email", "group_size", "last_login", "keep_id")


def find_mistyped_emails(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Match each unknown email from a failed login to every account within edit distance 1.

    Case and surrounding spaces are ignored. Two strings are within one edit only if they become equal
    when at most one character is deleted from each, so hashes of these deletion variants are the join key.
    Unlike blocking on a domain or a prefix, this only generates candidate pairs that are nearly equal.
    """
    failure_counts = (
        logs.where(is_failure())
        .groupBy("attempted_email")
        .agg(count("*").alias("failures"), F.min("id").alias("text_id"))
    )
    known_emails = users.selectExpr("id AS user_id", "email").withColumn(
        "meant", ascii_lower(trim("email"))
    )
    unknown_emails = materialize(
        failure_counts.join(
            users.selectExpr("email AS attempted_email").distinct(),
            "attempted_email",
            "left_anti",
        )
        .withColumn("typed", ascii_lower(trim("attempted_email")))
        .where(_is_within_max_length("typed", known_emails, "meant"))
    )
    # Deduplicate by normalized email so each is searched once, using the lowest id in its group.
    distinct_unknown = unknown_emails.groupBy("typed").agg(
        F.min("text_id").alias("text_id")
    )
    eligible_known = known_emails.where(
        _is_within_max_length("meant", unknown_emails, "typed")
    )
    distinct_known = eligible_known.groupBy("meant").agg(
        F.min("user_id").alias("meant_id")
    )
    candidates = (
        _hash_deletion_variants(distinct_unknown, "typed", "text_id")
        .join(_hash_deletion_variants(distinct_known, "meant", "meant_id"), "deletion")
        .select("text_id", "meant_id")
        .distinct()
    )
    matches = (
        candidates.join(distinct_unknown, "text_id")
        .join(distinct_known, "meant_id")
        .select("typed", "meant", levenshtein("typed", "meant", 1).alias("distance"))
        .where("distance >= 0")
    )
    return (
        matches.join(unknown_emails, "typed")
        .join(known_emails, "meant")
        .select("attempted_email", "user_id", "email", "distance", "failures")
    )


def _is_within_max_length(
    column: str, reference_df: DataFrame, reference_column: str
) -> Column:
    """Check that a string is short enough to be one edit from some reference string. Junk input can be very long."""
    return (
        char_length(column)
        <= reference_df.select(F.max(char_length(reference_column)) + 1).scalar()
    )


def _hash_deletion_variants(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Hash each string and each of its single-character deletion variants."""
    position, one = col("cut"), lit(1)
    # All deletions within a run of repeated characters give the same variant, so generate only the first.
    is_run_start = (position <= 1) | (
        substr(column, position, one) != substr(column, position - 1, one)
    )
    deletions = df.withColumn(
        "cut", explode(sequence(lit(0), char_length(column)))
    ).where(is_run_start)
    variant = concat(substr(column, one, position - 1), substr(column, position + 1))
    # Spark's size estimate misses this fan-out, so hint a sort-merge join to prevent a broadcast.
    return deletions.select(id_column, xxhash64(variant).alias("deletion")).hint(
        "merge"
    )
