"""Compute the Hilbert curve index of a point as a column expression.

The curve visits the corners of a hypercube in Gray code order and recurses into each corner with a
rotation and reflection (Hamilton, "Compact Hilbert indices", 2006). The possible orientations are
the states of a small transition table, which is looked up once per coordinate bit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the bigint Hilbert index of ``coordinates``, each below ``2**bits``. Consecutive indices are adjacent cells."""
    num_dims = len(coordinates)
    if not 1 <= num_dims <= MAX_DIMENSIONS or not 1 <= num_dims * bits <= 63:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 1 to 63 bits in all"
        )
    transitions = F.split(
        F.lit(",".join(map(str, _build_transition_table(num_dims)))), ","
    ).cast("array<int>")

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(value, level).cast("int") * (1 << axis)
            for axis, value in enumerate(coordinates)
        )
        transition = F.get(transitions, F.shiftleft(acc["state"], num_dims) + corner)
        index = F.shiftleft(acc["index"], num_dims) + transition.bitwiseAND(
            (1 << num_dims) - 1
        )
        return F.struct(
            F.shiftright(transition, num_dims).alias("state"), index.alias("index")
        )

    initial = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)),
        initial,
        apply_transition,
        lambda acc: acc["index"],
    )


def _build_transition_table(num_dims: int) -> list[int]:
    """Map each (orientation, corner) to the next orientation, with the corner's rank in the low ``num_dims`` bits."""
    num_corners = 1 << num_dims

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> num_dims - shift) % num_corners

    def gray_code(rank: int) -> int:
        return rank ^ rank >> 1

    table = [0] * (num_corners * num_dims * num_corners)
    for entry, axis, rank in product(
        range(num_corners), range(num_dims), range(num_corners)
    ):
        corner = rotate_left(gray_code(rank), axis + 1) ^ entry
        odd_rank = rank - 1 | 1
        inner_entry, inner_axis = (
            (gray_code(odd_rank - 1), (odd_rank ^ odd_rank + 1).bit_length() - 1)
            if rank
            else (0, 0)
        )
        next_state = (entry ^ rotate_left(inner_entry, axis + 1)) * num_dims + (
            axis + inner_axis + 1
        ) % num_dims
        table[(entry * num_dims + axis) * num_corners + corner] = (
            next_state * num_corners + rank
        )
    return table
