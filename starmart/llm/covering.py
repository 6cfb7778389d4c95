"""Hamming distance self-join of 64-bit fingerprints using anchor-point covering.

The anchors are the codewords of a covering code. Each fingerprint is indexed under its nearest anchor
(as ``resident``) and probes every anchor within the covering radius plus the distance, which includes
the nearest anchor of each of its neighbours (Afrati et al., "Anchor-points algorithms for Hamming and
edit distances using MapReduce", ICDT 2014).

The code is the product of three Golay codes, one per third of the fingerprint. Each is perfect:
every 23-bit word lies within three bits of exactly one codeword. The radius therefore applies per block,
and the blocks share the distance budget. That gives 2**36 anchors, so they stay sparse among billions of
fingerprints, and about 119 probes per fingerprint at distance 2.

A large cluster of near-duplicates still creates a few hot anchors, where every probe would be compared with
every indexed fingerprint. These use a meet-in-the-middle join: both sides enumerate all words within half the
distance and join on those midpoints. Every match is within the distance, so work grows only with the pairs found.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bitmap import filter_possible_matches
from starmart.operators.joins import lookup_join
from starmart.operators.sizes import get_shuffle_partitions
from starmart.storage.scratch import materialize

# The binary Golay code: its generator polynomial, length, check bits and covering radius.
GENERATOR = 0b110001110101
LENGTH = 23
CHECK_BITS = 11
RADIUS = 3
# The bit offset and width of each block of a fingerprint. Blocks are zero-padded.
BLOCKS = ((0, 22), (22, 21), (43, 21))
# Up to this distance, the broadcast table of error patterns has at most 390,656 rows.
MAX_DISTANCE = 4
# Anchors that index more fingerprints use the midpoint join. Up to about this size, comparing beats shuffling midpoints.
HOT_ANCHOR_THRESHOLD = 1 << 14


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    distance: int,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return each pair of the distinct ``fingerprint`` values that differ in at most ``distance`` bits, exactly once.

    Most probes of empty anchors are filtered out before the shuffle, and the probes of a skewed anchor
    are salted across tasks. ``hot_anchor_threshold`` affects only the join strategy, not the result.
    """
    index_df = materialize(
        find_nearby_anchors(fingerprints_df, 0).withColumnRenamed(
            "fingerprint", "resident"
        )
    )
    probes_df = materialize(
        filter_possible_matches(
            find_nearby_anchors(fingerprints_df, distance), index_df, "anchor"
        )
    )
    hot_anchors_df = materialize(
        index_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > hot_anchor_threshold)
        .select("anchor")
    )
    if hot_anchors_df.isEmpty():
        return _join_on_anchors(probes_df, index_df, distance)

    cold_index_df = materialize(
        lookup_join(index_df, hot_anchors_df, "anchor", "anti", spread_by=["resident"])
    )
    hot_index_df = lookup_join(
        index_df, hot_anchors_df, "anchor", "semi", spread_by=["resident"]
    ).select("resident")
    hot_probes_df = lookup_join(
        probes_df, hot_anchors_df, "anchor", "semi", spread_by=["fingerprint"]
    ).select("fingerprint")
    return _join_on_anchors(probes_df, cold_index_df, distance).union(
        _join_on_midpoints(hot_probes_df, hot_index_df, distance)
    )


def find_nearby_anchors(fingerprints_df: DataFrame, distance: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` at most ``distance`` bits beyond the covering radius."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    error_patterns_df = F.broadcast(
        _error_patterns(fingerprints_df.sparkSession, distance)
    )
    anchors_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("bigint").alias("anchor"), F.lit(0).alias("spent")
    )
    for offset, width in BLOCKS:
        block = F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        codeword_index = F.shiftright(block.bitwiseXOR(F.col("error")), CHECK_BITS)
        anchor = F.shiftleft("anchor", LENGTH - CHECK_BITS) + codeword_index
        total_excess = F.col("spent") + F.col("excess")
        matched_df = (
            anchors_df.withColumn("syndrome", _syndrome(block))
            .join(error_patterns_df, "syndrome")
            .filter(total_excess <= distance)
        )
        anchors_df = matched_df.select(
            "fingerprint", anchor.alias("anchor"), total_excess.alias("spent")
        )
    return anchors_df.drop("spent")


def _join_on_anchors(
    probes_df: DataFrame, index_df: DataFrame, distance: int
) -> DataFrame:
    indexed = F.col("resident")
    probe = F.col("fingerprint")
    is_match = (indexed < probe) & (F.bit_count(indexed.bitwiseXOR(probe)) <= distance)
    return lookup_join(
        probes_df,
        index_df,
        "anchor",
        "inner",
        where=is_match,
        spread_by=["fingerprint"],
    ).select(indexed, probe)


def _join_on_midpoints(
    probes_df: DataFrame, index_df: DataFrame, distance: int
) -> DataFrame:
    """Join on midpoints, emitting each pair only where ``resident`` has the lower half of the differing bits flipped."""
    indexed = F.col("resident")
    probe = F.col("fingerprint")
    lower_flips, upper_flips = (
        column.bitwiseXOR(F.col("midpoint")) for column in (indexed, probe)
    )
    below_upper_mask = F.coalesce(
        F.try_subtract(upper_flips, F.lit(1)), F.lit(-1)
    ).bitwiseAND(F.bitwise_not(upper_flips))
    is_canonical_midpoint = (
        lower_flips.bitwiseAND(below_upper_mask) == lower_flips
    ) & (F.bit_count(upper_flips) - F.bit_count(lower_flips)).between(0, 1)
    # Force a sort-merge join: the optimizer doesn't account for the exploded midpoint rows and might broadcast them.
    joined_df = _enumerate_midpoints(probes_df, distance - distance // 2).join(
        _enumerate_midpoints(index_df, distance // 2).hint("merge"), "midpoint"
    )
    return joined_df.filter((indexed < probe) & is_canonical_midpoint).select(
        indexed, probe
    )


def _enumerate_midpoints(df: DataFrame, max_flips: int) -> DataFrame:
    """Pair each distinct value of the single-column ``df`` with every ``midpoint`` within ``max_flips`` bits."""
    (column_name,) = df.columns
    bits = [*(1 << bit for bit in range(63)), -1 << 63]
    masks = (
        sum(flipped_bits)
        for num_flips in range(max_flips + 1)
        for flipped_bits in combinations(bits, num_flips)
    )
    flip_mask = F.explode(
        F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    )
    exploded_df = (
        df.repartition(get_shuffle_partitions(df), column_name)
        .distinct()
        .withColumn("flips", flip_mask)
    )
    return exploded_df.select(
        column_name, F.col(column_name).bitwiseXOR(F.col("flips")).alias("midpoint")
    )


def _error_patterns(spark: SparkSession, distance: int) -> DataFrame:
    """Return the error patterns that correct a word with their ``syndrome`` to a codeword, and their ``excess`` weight."""
    error = F.col("id")
    excess = F.greatest(F.bit_count(error) - RADIUS, F.lit(0))
    low_weight_df = spark.range(1 << LENGTH).filter(excess <= distance)
    return low_weight_df.select(
        _syndrome(error).alias("syndrome"), error.alias("error"), excess.alias("excess")
    )


def _syndrome(word: Column) -> Column:
    """Compute ``word`` modulo the generator polynomial, as one parity per check bit. The result is zero for codewords."""
    remainders = [1]
    while len(remainders) < LENGTH:
        shifted = remainders[-1] << 1
        remainders.append(shifted ^ GENERATOR if shifted >> CHECK_BITS else shifted)
    parity_masks = (
        sum(
            (remainder >> check_bit & 1) << bit
            for bit, remainder in enumerate(remainders)
        )
        for check_bit in range(CHECK_BITS)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1) * (1 << check_bit)
        for check_bit, mask in enumerate(parity_masks)
    )
