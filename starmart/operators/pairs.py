"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in very large baskets.

A basket of n items has n^2/2 pairs, nearly all of which occur nowhere else. Two items that share
``t`` baskets must share one that is not among either's ``t - 1`` largest (the prefix filter of
Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's largest baskets are therefore deferred during
candidate generation, and then probed only for the few candidates that could still reach ``t``.
A basket that is still large after that is split into tiles for separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.buckets import (
    materialize_bucketed,
    compute_bucket_count,
    count_if_large,
)
from starmart.storage.scratch import materialize

ITEMS_PER_BLOCK = 128
# Task memory used by one basket item and its pairs while they are collected and counted.
TILE_ENTRY_BYTES = 800


def frequent_pairs(
    items_df: DataFrame,
    min_baskets: int,
    block_items: int = ITEMS_PER_BLOCK,
    *,
    min_percent: int = 0,
) -> DataFrame:
    """Return each pair ``a`` < ``b`` that co-occurs in at least ``min_baskets`` baskets, with its ``together`` count.

    ``items_df`` has distinct ``basket`` and ``item`` rows. It is read several times, so materialize it
    first. ``block_items`` is the size above which a basket counts as large; it affects only performance.

    With ``min_percent``, a pair is pruned if its rarer item's basket count is below that percentage
    of the other item's. Pruning happens before the pairs are shuffled.
    """
    sized_df = _with_large_basket_sizes(items_df, block_items)
    large_basket_items_df = materialize(sized_df.filter("size IS NOT NULL"))
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_df = materialize(
        large_basket_items_df.withColumn("place", F.row_number().over(size_desc_window))
        .filter(F.col("place") < min_baskets)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held"))
    )

    prefix_df = lookup_join(sized_df, deferred_df, "item", keys_from=items_df).filter(
        "held IS NULL OR NOT array_contains(held, basket)"
    )
    if min_percent:
        prefix_df = lookup_join(
            prefix_df,
            materialize(items_df.groupBy("item").count()),
            "item",
            "inner",
            keys_from=items_df,
        )
    buckets = compute_bucket_count(
        items_df.sparkSession, count_if_large(items_df), TILE_ENTRY_BYTES
    )
    candidates_df = materialize(
        _generate_pairs_by_tile(prefix_df, block_items, min_percent, buckets)
        .groupBy("a", "b", "unseen")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") + F.col("unseen") >= min_baskets)
    )
    counts_df = candidates_df.drop("unseen").unionByName(
        _probe_deferred_baskets(
            candidates_df.filter("unseen > 0"), deferred_df, large_basket_items_df
        )
    )
    return (
        counts_df.groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= min_baskets)
    )


def find_item_bundles(items_df: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``baskets`` count and ``bundle``, the minimum item in exactly the same baskets.

    Basket sets are compared by size and a 128-bit digest, which avoids collecting a set into one row.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    digests_df = items_df.groupBy("item").agg(
        F.count("*").alias("baskets"), digest.alias("digest")
    )
    bundle = F.min("item").over(Window.partitionBy("baskets", "digest"))
    return digests_df.select("item", "baskets", bundle.alias("bundle"))


def _with_large_basket_sizes(items_df: DataFrame, size_threshold: int) -> DataFrame:
    """Add the basket ``size`` for baskets larger than ``size_threshold``, and null for the others."""
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    return lookup_join(
        items_df, materialize(sizes_df.filter(F.col("size") > size_threshold)), "basket"
    )


def _generate_pairs_by_tile(
    prefix_df: DataFrame, block_items: int, min_percent: int, buckets: int = 0
) -> DataFrame:
    """Emit ``a``, ``b`` and ``unseen``, an upper bound on their shared deferred baskets, once per shared basket.

    Items are hashed into blocks, and a tile holds two blocks. A small basket is a single tile.
    """
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_items), F.lit(1))
    basket_count = (F.col("count") if min_percent else F.lit(0)).alias("baskets")
    entry = F.struct(
        "item",
        F.coalesce(F.array_size("held"), F.lit(0)).alias("held"),
        "block",
        basket_count,
    )
    tile_items_df = (
        prefix_df.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_keys = ["basket", "low", "high"]
    entries_df = (
        materialize_bucketed(tile_items_df.drop("partner"), tile_keys, buckets)
        if buckets
        else tile_items_df
    )
    tiles_df = entries_df.groupBy(*tile_keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return (
        tiles_df.selectExpr(
            "low = high AS one_block", "entries", "posexplode(entries) AS (position, x)"
        )
        .selectExpr(
            "one_block",
            "x",
            "explode(slice(entries, position + 2, size(entries))) AS y",
        )
        .filter("one_block OR x.block != y.block")
        .filter(
            f"100 * least(x.baskets, y.baskets) >= {min_percent} * greatest(x.baskets, y.baskets)"
        )
        .selectExpr("x.item AS a", "y.item AS b", "least(x.held, y.held) AS unseen")
    )


def _probe_deferred_baskets(
    candidates_df: DataFrame, deferred_df: DataFrame, large_basket_items_df: DataFrame
) -> DataFrame:
    """Return one row for each basket that contains both items of a candidate pair but was deferred for either."""
    probes_df = candidates_df
    for side in "ab":
        probes_df = lookup_join(
            probes_df,
            deferred_df.toDF(side, f"held_{side}"),
            side,
            "inner",
            keys_from=candidates_df,
        )
    probes_df = probes_df.select(
        "a", "b", F.explode(F.array_union("held_a", "held_b")).alias("basket")
    )
    for side in "ab":
        probes_df = lookup_join(
            probes_df,
            large_basket_items_df.select("basket", F.col("item").alias(side)),
            ["basket", side],
            "semi",
        )
    return probes_df.select("a", "b", F.lit(1).alias("together"))
