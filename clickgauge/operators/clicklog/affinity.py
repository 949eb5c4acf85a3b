"""Co-click analysis of teasers clicked by the same users on the same day.

A basket is the set of teasers a user clicks in one day. Typical baskets are small, so their pairs
are enumerated. A crawler's basket can cover most of the site, so its pairs are looked up instead:
a pair needs at least two users, so candidate generation can skip the most active one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from clickgauge.functions.times import utc_day
from clickgauge.operators.clicklog.counts import is_click
from clickgauge.operators.components import connected_components
from clickgauge.operators.frames import filter_not_null
from clickgauge.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_key_totals,
)
from clickgauge.workspace import materialize

# Larger baskets are split into blocks of about this size. Affects execution only, not results.
MAX_SMALL_BASKET_SIZE = 64

_PAIR_KEYS = ("teaser_a", "teaser_b")
_BASKET_KEYS = ("user_id", "day")


def get_daily_clicks(events: DataFrame) -> DataFrame:
    """Return distinct (user, teaser, day) clicks, materialized for reuse by the operators below."""
    clicks = filter_not_null(events, "user_id", "teaser_id", "event_time").filter(
        is_click()
    )
    return materialize(
        clicks.select(
            "user_id", "teaser_id", utc_day("event_time").alias("day")
        ).distinct()
    )


def find_co_clicked_pairs(
    clicks: DataFrame, basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return teaser pairs co-clicked by at least two users, with their cosine similarity."""
    hot_keys = find_hot_keys(clicks, ["teaser_id"])
    clicker_counts = clicks.groupBy("teaser_id").agg(
        count_distinct("user_id").alias("clickers")
    )
    pairs = _count_shared_users(clicks, basket_size, hot_keys).filter(
        "shared_users >= 2"
    )
    return _join_teaser_columns(pairs, clicker_counts, hot_keys).select(
        *_PAIR_KEYS,
        "shared_users",
        "clickers_a",
        "clickers_b",
        expr("shared_users / sqrt(double(clickers_a) * clickers_b)").alias(
            "similarity"
        ),
    )


def find_audience_groups(
    clicks: DataFrame,
    overlap_divisor: int = 20,
    basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Group teasers into connected components by audience overlap.

    An edge links teasers that share at least 1 / ``overlap_divisor`` of both audiences. Most edges
    are redundant for connectivity. Teasers that appear in the same large baskets, and are linked by
    those alone, collapse into one representative. This avoids enumerating every pair in the overlap
    of two crawlers.
    """
    min_shared_users = greatest(ceil(col("clickers") / overlap_divisor), lit(2))
    audiences = clicks.groupBy("teaser_id").agg(
        count_distinct("user_id").alias("clickers")
    )
    audiences = materialize(audiences.withColumn("needed", min_shared_users))
    eligible_teasers = audiences.filter("clickers >= needed").drop("clickers")
    hot_keys = find_hot_keys(clicks, ["teaser_id"])
    basket_clicks = salted_join(
        clicks, eligible_teasers, ["teaser_id"], _BASKET_KEYS, hot=hot_keys
    )
    basket_clicks = materialize(
        with_key_totals(basket_clicks, _BASKET_KEYS, {"size": count("*")})
    )
    is_large = col("size") > basket_size
    large_baskets = basket_clicks.filter(is_large).drop("size")

    equivalent_teasers = materialize(_group_equivalent_teasers(large_baskets))
    representatives = equivalent_teasers.filter("teaser_id = head").select("teaser_id")
    representative_clicks = salted_join(
        large_baskets.drop("needed"),
        representatives,
        ["teaser_id"],
        _BASKET_KEYS,
        "left_semi",
        hot_keys,
    )
    pairs = _add_large_basket_counts(
        _generate_small_basket_pairs(basket_clicks.filter(~is_large)),
        large_baskets,
        hot_keys,
    ).union(
        _count_shared_users(materialize(representative_clicks), basket_size, hot_keys)
    )
    nodes = audiences.join(equivalent_teasers, "teaser_id", "left")
    nodes = nodes.select(
        "teaser_id", "needed", coalesce("head", "teaser_id").alias("node")
    )
    edges = _join_teaser_columns(pairs, nodes, hot_keys).filter(
        "shared_users >= greatest(needed_a, needed_b) AND node_a != node_b"
    )
    components = connected_components(edges.select("node_a", "node_b").distinct())
    members = salted_join(nodes, components, ["node"], ["teaser_id"], "left").select(
        "teaser_id", coalesce("component", "node").alias("component")
    )
    group_aggregates = {"group_id": F.min("teaser_id"), "group_size": count("*")}
    return with_key_totals(materialize(members), ["component"], group_aggregates).drop(
        "component"
    )


def _group_equivalent_teasers(large_baskets: DataFrame) -> DataFrame:
    """Map each teaser that large baskets alone could link to its representative, ``head``.

    Among teasers in the same large baskets, the representative has the lowest shared-user
    threshold, so it has every large-basket edge that any of the others has.
    """
    # A 128-bit fingerprint of the teaser's set of baskets.
    digests = {
        f"digest_{n}": bit_xor(xxhash64(lit(n), *_BASKET_KEYS)) for n in range(2)
    }
    profiles = large_baskets.groupBy("teaser_id", "needed").agg(
        count_distinct("user_id").alias("readers"),
        *(digest.alias(name) for name, digest in digests.items()),
    )
    representative = min_by("teaser_id", struct("needed", "teaser_id"))
    eligible_teasers = materialize(profiles.filter("readers >= needed"))
    return with_key_totals(
        eligible_teasers, list(digests), {"head": representative}
    ).select("teaser_id", "head")


def _add_large_basket_counts(
    small_basket_pairs: DataFrame, large_baskets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return exact user counts for small-basket pairs, including matches in large baskets."""
    clicks_a, clicks_b = (
        large_baskets.select(col("teaser_id").alias(key), *_BASKET_KEYS)
        for key in _PAIR_KEYS
    )
    small_basket_pairs = materialize(small_basket_pairs)
    candidate_pairs = small_basket_pairs.select(*_PAIR_KEYS).distinct()
    matched_a = salted_join(
        candidate_pairs,
        clicks_a,
        ["teaser_a"],
        _PAIR_KEYS,
        hot=hot_keys.under("teaser_a"),
    )
    matched_both = salted_join(
        matched_a,
        clicks_b,
        clicks_b.columns,
        _PAIR_KEYS,
        "left_semi",
        hot_keys.under("teaser_b"),
    )
    return _count_users_per_pair(
        small_basket_pairs.union(matched_both.select(*_PAIR_KEYS, "user_id"))
    )


def _count_shared_users(
    clicks: DataFrame, basket_size: int, hot_keys: HotKeys
) -> DataFrame:
    """Return exact user counts for a superset of the pairs shared by at least two users."""
    heavy_users = materialize(
        clicks.groupBy("user_id", "day")
        .count()
        .filter(col("count") > basket_size)
        .groupBy("user_id")
        .agg(F.max("count").alias("largest_basket"))
    )
    if heavy_users.isEmpty():
        return _count_users_per_pair(_generate_small_basket_pairs(clicks))

    enriched_clicks = salted_join(
        clicks, heavy_users, ["user_id"], ["teaser_id", "day"], "left"
    )
    regular_user_clicks = enriched_clicks.filter(col("largest_basket").isNull())
    heavy_user_clicks = materialize(filter_not_null(enriched_clicks, "largest_basket"))
    most_active_user = F.max(struct("largest_basket", "user_id"))
    annotated_clicks = materialize(
        with_key_totals(heavy_user_clicks, ["teaser_id"], {"busiest": most_active_user})
    )
    is_most_active = col("user_id") == col("busiest.user_id")
    candidate_pairs = _generate_small_basket_pairs(regular_user_clicks).union(
        _generate_large_basket_pairs(
            annotated_clicks.filter(~is_most_active), basket_size
        )
    )
    click_days = annotated_clicks.groupBy(
        "teaser_id", "user_id", is_most_active.alias("is_busiest")
    ).agg(collect_list("day").alias("days"))
    return _add_most_active_users(
        _count_users_per_pair(candidate_pairs), materialize(click_days), hot_keys
    )


def _add_most_active_users(
    pairs: DataFrame, click_days: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Increment a pair's count if either teaser's most active user co-clicked the pair.

    Candidate generation skips these users. At most one can be missing per pair: a user who clicked
    both teasers and is the most active user of either.
    """
    pairs = _join_teaser_columns(
        pairs, click_days.filter("is_busiest").drop("is_busiest"), hot_keys
    )
    for side, other_side in ("ab", "ba"):
        join_keys = [f"teaser_{other_side}", f"user_id_{side}"]
        lookup = click_days.drop("is_busiest").toDF(*join_keys, f"other_days_{side}")
        pairs = salted_join(
            pairs, lookup, join_keys, _PAIR_KEYS, "left", hot_keys.under(join_keys[0])
        )
    has_co_click = arrays_overlap("days_a", "other_days_a") | arrays_overlap(
        "days_b", "other_days_b"
    )
    shared_users = col("shared_users") + when(has_co_click, 1).otherwise(0)
    return pairs.select(*_PAIR_KEYS, shared_users.alias("shared_users"))


def _generate_small_basket_pairs(clicks: DataFrame) -> DataFrame:
    return (
        clicks.groupBy("user_id", "day")
        .agg(collect_list("teaser_id").alias("basket"))
        .filter(size("basket") > 1)
        .withColumn("teaser_a", explode("basket"))
        .select("teaser_a", explode("basket").alias("teaser_b"), "user_id")
        .filter("teaser_a < teaser_b")
    )


def _generate_large_basket_pairs(clicks: DataFrame, basket_size: int) -> DataFrame:
    """Generate pairs, block by block, among teasers that a more active user also clicked."""
    basket_clicks = with_key_totals(
        clicks.select(*_BASKET_KEYS, "teaser_id"), _BASKET_KEYS, {"size": count("*")}
    )
    block_id = pmod(xxhash64("teaser_id"), ceil(col("size") / basket_size)).alias(
        "block"
    )
    blocks = basket_clicks.groupBy(*_BASKET_KEYS, block_id).agg(
        collect_list("teaser_id").alias("teasers")
    )
    replicated_blocks = blocks.select(
        *_BASKET_KEYS,
        struct("block", "teasers").alias("own"),
        explode(sequence(lit(0), "block")).alias("block"),
    )
    # A sort-merge join distributes block pairs; a broadcast join would keep a basket in one task.
    return (
        replicated_blocks.join(blocks.hint("merge"), [*_BASKET_KEYS, "block"])
        .withColumn("one", explode("own.teasers"))
        .withColumn("other", explode("teasers"))
        .filter("block != own.block OR one < other")
        .select(least("one", "other"), greatest("one", "other"), "user_id")
    )


def _count_users_per_pair(pairs: DataFrame) -> DataFrame:
    shared_users = count_distinct("user_id").alias("shared_users")
    return pairs.groupBy(*_PAIR_KEYS).agg(shared_users)


def _join_teaser_columns(
    pairs: DataFrame, teaser_attributes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join ``teaser_attributes`` to both sides of each pair, suffixing columns with _a and _b."""
    for side in "ab":
        join_key = f"teaser_{side}"
        column_names = (
            join_key if name == "teaser_id" else f"{name}_{side}"
            for name in teaser_attributes.columns
        )
        pairs = salted_join(
            pairs,
            teaser_attributes.toDF(*column_names),
            [join_key],
            _PAIR_KEYS,
            "left",
            hot_keys.under(join_key),
        )
    return pairs
