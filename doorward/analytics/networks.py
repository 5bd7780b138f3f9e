"""Analytics on the bipartite graph of accounts and their login IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull

from doorward.functions.log_events import is_failure, is_login
from doorward.plans.components import connected_components
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

_ITERATIONS_PER_PLAN = 4


def build_login_edges(logs: DataFrame) -> DataFrame:
    """Return the distinct `(user_id, ip_address)` pairs from successful logins."""
    return logs.where(is_login()).select("user_id", "ip_address").dropna().distinct()


def find_linked_accounts(logs: DataFrame, max_users_per_address: int = 20) -> DataFrame:
    """Find connected components of accounts that share IP addresses, each identified by its lowest user id.

    Addresses with more than `max_users_per_address` accounts are considered public and do not imply a link.
    Each account is linked to one anchor account per address, which gives the same components as all pairs would.
    """
    edges = build_login_edges(logs)
    shared_addresses = (
        edges.groupBy("ip_address")
        .agg(F.min("user_id").alias("anchor"), count("*").alias("users"))
        .where(col("users").between(2, max_users_per_address))
    )
    account_edges = lookup_join(
        edges, shared_addresses, ["ip_address"], "inner"
    ).selectExpr("user_id AS a", "anchor AS b")
    members = materialize(connected_components(account_edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner").selectExpr(
        "node AS user_id", "group_id", "group_size"
    )


def propagate_address_risk(logs: DataFrame, iterations: int = 10) -> DataFrame:
    """Score accounts from 0 to 1 by propagating IP address failure rates through the login graph.

    An address's base score is its failure rate. Each iteration sets an account's score to the mean of its
    addresses, then sets an address's score to the average of its base score and its accounts' mean.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    attempts = logs.where((is_login() | is_failure()) & isnotnull("ip_address"))
    base_scores = attempts.groupBy("ip_address").agg(
        avg(is_failure().cast("double")).alias("base")
    )
    # Store the base score on each edge to avoid a third join in every iteration.
    edges = materialize(
        lookup_join(build_login_edges(logs), base_scores, ["ip_address"], "inner")
    )

    def compute_account_scores(scored_edges: DataFrame, score_column: str) -> DataFrame:
        return scored_edges.groupBy("user_id").agg(
            count("*").alias("addresses"), avg(score_column).alias("risk")
        )

    account_scores = compute_account_scores(edges, "base")
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            account_scores = materialize(account_scores)
        address_scores = (
            lookup_join(edges, account_scores, ["user_id"], "inner")
            .groupBy("ip_address")
            .agg(expr("(max(base) + avg(risk)) / 2 AS score"))
        )
        account_scores = compute_account_scores(
            lookup_join(edges, address_scores, ["ip_address"], "inner"), "score"
        )
    return account_scores
