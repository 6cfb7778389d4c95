"""Pack pieces into training sequences using hierarchical residual best-fit bin packing.

Each partition packs its own pieces, longest first, each into the fullest bin that has room. Nearly
full bins are final. The rest are merged up a tree whose leaves are the partitions: each node repacks
its children's underfull bins as items and passes any that remain underfull to its parent. Only the
sizes of those few bins are shuffled. A node with too many items is packed in several parts; if that
node is the root, the remaining underfull bins from its parts are merged in one more round.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import pack_row, row_schema_with, unpack_row
from starmart.operators.joins import lookup_join
from starmart.session import create_literal_df
from starmart.storage.scratch import materialize

# Approximate in-memory limits for one best-fit pass: number of items, and bytes of piece data.
GROUP_ITEMS, GROUP_BYTES = 200_000, 64 << 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    *,
    fill_threshold: float = 0.99,
    fan_in: int = 16,
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, overwriting any existing columns with those names.

    Pieces in a sequence are contiguous from offset 0, and their total ``length`` is at most
    ``capacity``. Every row, including duplicates, is placed exactly once, and pieces of equal length
    keep their input order. A null length counts as 0, and a length above ``capacity`` raises an
    error. Empty input returns no rows. Packing is most efficient when each partition has a mix of
    lengths, so avoid sorting by length beforehand.
    """
    if fan_in < 2:
        raise ValueError("a node must merge at least two children")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, group_items):
            bin_ids, offsets, fills = best_fit_decreasing(
                block["size"].to_numpy(), capacity
            )
            placement_cols = {
                "bin": block["item"].take(bin_ids),
                "offset": offsets,
                "fill": fills,
            }
            yield from pa.table(
                {name: block[name] for name in ("row", "node", "item")} | placement_cols
            ).to_batches()

    items = pieces.select(
        pack_row(pieces.columns),
        F.spark_partition_id().alias("node"),
        F.monotonically_increasing_id().alias("item"),
        F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("size"),
    )
    schema = row_schema_with(
        items, "node int, item bigint, bin bigint, offset bigint, fill bigint"
    )
    placements = materialize(items.mapInArrow(pack_partition, schema))

    level, moves, part_counts = placements, None, []
    while moves is None or sum(part_counts) > 1:
        underfull = level.where(
            (F.col("item") == F.col("bin"))
            & (F.col("fill") < fill_threshold * capacity)
        )
        parent_items = underfull.selectExpr(
            f"int(node div {fan_in}) AS node", "item", "fill AS size"
        )
        if len(part_counts) == 1:
            level, part_counts = _merge_leftovers(
                parent_items, capacity, part_counts[0]
            )
        else:
            level, part_counts = _merge_round(parent_items, capacity, group_items)
        moves = _compose_moves(
            moves,
            level.where("item != bin").selectExpr(
                "item AS bin", "bin AS target", "offset AS shift"
            ),
        )

    offset = F.col("offset") + F.coalesce("shift", F.lit(0))
    return unpack_row(
        lookup_join(placements, moves, "bin"),
        {"sequence_id": F.coalesce("target", "bin"), "offset": offset},
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, total ``length`` and piece start ``offsets`` for each ``sequence_id``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("parts.offset").alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items and return each one's bin id (the index of the bin's first item), offset and total bin fill."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"every length must be between 0 and {capacity}")
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        pos = bisect_left(free_sizes, size)
        free_size, bin_id = (
            (free_sizes[pos], bins_by_free_size[free_sizes[pos]].pop())
            if pos < len(free_sizes)
            else (capacity, item)
        )
        if bin_id != item and not bins_by_free_size[free_size]:
            del free_sizes[pos], bins_by_free_size[free_size]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if free_size - size not in bins_by_free_size:
            insort(free_sizes, free_size - size)
        bins_by_free_size.setdefault(free_size - size, []).append(bin_id)
    return (
        bin_ids,
        offsets,
        np.bincount(bin_ids, sizes, len(sizes)).astype(np.int64)[bin_ids],
    )


def _blocks(batches: Iterable[pa.RecordBatch], group_items: int) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= group_items or num_bytes >= GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _merge_round(
    bins: DataFrame, capacity: int, group_items: int
) -> tuple[DataFrame, list[int]]:
    """Repack each node's bins as items, splitting large nodes into parts. Return the placements and per-node part counts."""

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item")
        bin_ids, offsets, fills = best_fit_decreasing(
            group["size"].to_numpy(), capacity
        )
        return group[["node", "item"]].assign(
            bin=group["item"].to_numpy()[bin_ids], offset=offsets, fill=fills
        )

    # Safe to collect: the number of nodes is bounded by the number of input partitions.
    node_parts = [
        (node, ceil(count / group_items))
        for node, count in bins.groupBy("node").count().collect()
    ]
    with_parts = bins.join(
        F.broadcast(
            create_literal_df(bins.sparkSession, node_parts, "node int, parts int")
        ),
        "node",
    )
    groups = with_parts.withColumn("part", F.pmod(F.xxhash64("item"), "parts")).groupBy(
        "node", "part"
    )
    merged = groups.applyInPandas(
        pack_group, "node int, item bigint, bin bigint, offset bigint, fill bigint"
    )
    return materialize(merged), [num_parts for _, num_parts in node_parts]


def _merge_leftovers(
    bins: DataFrame, capacity: int, num_parts: int
) -> tuple[DataFrame, list[int]]:
    """Merge the underfull bins from the root's parts into as few bins as a global best-fit pass would produce.

    Bins more than half full cannot be merged with each other, and each part leaves at most one bin
    that is half full or less. Each of those needs at most one target bin, and anything that fits in
    a bin also fits in an emptier one. So only the ``2 * num_parts`` emptiest bins need repacking,
    and the rest are left unchanged.
    """
    return _merge_round(
        bins.orderBy("size", "item").limit(2 * num_parts), capacity, 2 * num_parts
    )


def _compose_moves(earlier: DataFrame | None, later: DataFrame) -> DataFrame:
    """Combine two rounds of (``bin``, ``target``, ``shift``) moves, resolving earlier targets that were later moved."""
    if earlier is None:
        return later
    joined = earlier.join(
        later.toDF("target", "next_target", "next_shift"), "target", "left"
    )
    resolved = joined.selectExpr(
        "bin", "coalesce(next_target, target)", "shift + coalesce(next_shift, 0)"
    )
    return materialize(later.union(resolved))
