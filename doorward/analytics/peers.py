"""Similarity search that matches each user to a peer with similar access requests.

Users are compared by the Jaccard similarity of the `(resource, action)` pairs they requested. One match
is enough, so the cheapest steps run first and matched users are not searched for again:

1. Users with identical profiles are grouped and matched to each other.
2. Profiles are hashed into MinHash LSH buckets and compared with only three anchors per bucket.
3. Unmatched profiles are retried with new hashes, new anchors and many more buckets.

This bounds the number of candidates per profile, so the cost is linear in the number of users.
"""

from fractions import Fraction
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count_if,
    explode,
    isnull,
    max_by,
    min_by,
    size,
    xxhash64,
)

from doorward.analytics.usage import get_requested_permissions
from doorward.functions.arrays import collect_sorted_set
from doorward.plans.groups import (
    count_by,
    last_per_key,
    repartition_for_compute,
    union_all,
)
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.plans.ordered import number_rows

# Narrow bands find peers where users are sparse, and wide ones keep buckets small where they are dense.
_BAND_WIDTHS = (3, 4, 4, 5, 5, 6, 6, 8)
_BAND_WIDTHS_BY_PASS = (
    _BAND_WIDTHS,
    (2, 3, *_BAND_WIDTHS) * 6,
    (2, 3, *_BAND_WIDTHS) * 6,
)
_NUM_MINHASHES = 24


def find_similar_usage_peers(
    sessions: DataFrame,
    requests: DataFrame,
    min_size: int = 5,
    acceptable: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return `(user_id, set_size, peer_id, similarity)` among users who requested at least `min_size` permissions.

    The reported similarity is exact and at least `acceptable`. The search is approximate: it is tuned for
    over 95% recall among users who have a peer with similarity 0.6 or above.
    """
    if not 0 < acceptable <= 1:
        raise ValueError("acceptable must be above 0 and at most 1")
    item_sets = materialize(_build_item_sets(sessions, requests, min_size, acceptable))
    profiles = materialize(
        item_sets.groupBy("set_size", "items").agg(
            F.min("user_id").alias("first"), F.max("user_id").alias("last")
        )
    )
    same_profile_matches = profiles.where("first <> last").selectExpr(
        "first",
        "size(items) / (2 * set_size - size(items)) AS similarity",
        "first AS peer_id",
    )
    matches = same_profile_matches.where(col("similarity") >= float(acceptable))
    for seed, band_widths in enumerate(_BAND_WIDTHS_BY_PASS):
        pairs = _generate_candidate_pairs(
            profiles.join(matches.selectExpr("first", "true AS done"), "first", "left"),
            band_widths,
            seed,
        )
        matches = union_all(
            [matches, materialize(_best_peers(pairs, profiles, acceptable))]
        )
    return lookup_join(
        item_sets, profiles.join(matches, "first"), ["set_size", "items"], "inner"
    ).selectExpr(
        "user_id",
        "set_size",
        "IF(peer_id = user_id, last, peer_id) AS peer_id",
        "similarity",
    )


def _build_item_sets(
    sessions: DataFrame, requests: DataFrame, min_size: int, acceptable: Fraction
) -> DataFrame:
    """Return each user's `set_size` and integer-encoded `items`.

    A permission requested by only one user counts towards `set_size` but is omitted from `items`, so a scanner
    that generates many unique resource names is filtered out without collecting them into an array.
    """
    requested = materialize(get_requested_permissions(sessions, requests))
    shared_items = count_by(requested, ["resource", "action"], "askers").where(
        "askers > 1"
    )
    encoded = lookup_join(
        requested,
        number_rows(shared_items, ["askers", "resource", "action"], "item"),
        ["resource", "action"],
    )
    item_sets = encoded.groupBy("user_id").agg(
        F.count("*").alias("set_size"), collect_sorted_set("item").alias("items")
    )
    return item_sets.where(
        (col("set_size") >= min_size)
        & _meets_min_ratio(size("items"), acceptable, col("set_size"))
    )


def _generate_candidate_pairs(
    profiles: DataFrame, band_widths: tuple[int, ...], seed: int
) -> DataFrame:
    """Pair each unmatched profile with the anchors of its buckets (one per band), as `(first, peer_id)`."""
    minhash_exprs = (
        f"array_min(transform(items, item -> xxhash64(item, {seed}, {n})))"
        for n in range(_NUM_MINHASHES)
    )
    rng = Random(seed)
    signature_exprs = [f"signature[{index}]" for index in range(_NUM_MINHASHES)]
    bucket_exprs = (
        f"xxhash64({', '.join(rng.sample(signature_exprs, width))})"
        for width in band_widths
    )
    signatures = materialize(
        repartition_for_compute(profiles).selectExpr(
            "first",
            "set_size",
            "done",
            f"array({', '.join(minhash_exprs)}) AS signature",
        )
    )
    bucketed = signatures.selectExpr(
        "first",
        "set_size",
        "done",
        f"explode(array({', '.join(bucket_exprs)})) AS bucket",
    )
    # A bucket's smallest set has the fewest items that can mismatch; the other two anchors are random members.
    sample_hash = xxhash64("bucket", "first")
    anchor_exprs = (
        min_by("first", col("set_size") + sample_hash / 2.0**64),
        min_by("first", sample_hash),
        max_by("first", sample_hash),
    )
    anchors = (
        bucketed.groupBy("bucket")
        .agg(
            array_distinct(array(*anchor_exprs)).alias("anchors"),
            count_if(isnull("done")).alias("seekers"),
        )
        .where("seekers > 0 AND size(anchors) > 1")
    )
    with_anchors = lookup_join(
        bucketed.where("done IS NULL"), anchors, ["bucket"], "inner"
    )
    return (
        with_anchors.select("first", explode("anchors").alias("peer_id"))
        .where("peer_id <> first")
        .distinct()
    )


def _best_peers(
    pairs: DataFrame, profiles: DataFrame, acceptable: Fraction
) -> DataFrame:
    peers = profiles.selectExpr(
        "first AS peer_id", "set_size AS peer_size", "items AS peer_items"
    )
    intersection_size = size(array_intersect("items", "peer_items"))
    similarity = (
        intersection_size / (col("set_size") + col("peer_size") - intersection_size)
    ).alias("similarity")
    scored = (
        lookup_join(pairs, peers, ["peer_id"], "inner")
        .join(profiles, "first")
        .select("first", similarity, "peer_id")
    )
    # Filter after aggregating so the expensive intersection is not pushed down into the join condition.
    return last_per_key(scored, ["first"], ["similarity", "peer_id"]).where(
        col("similarity") >= float(acceptable)
    )


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count.cast("bigint") * min_ratio.denominator >= total * min_ratio.numerator
