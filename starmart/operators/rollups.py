"""Hierarchical rollups with an exact distinct count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_with_distinct(
    df: DataFrame, levels: Sequence[str], key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Roll up the additive ``measures`` and the ``distinct`` count of ``key``, grouped by the first ``depth`` ``levels``.

    A plain rollup shuffles a copy of every row for each level. Instead, each key's finest-grain groups
    are sorted and flagged at the levels where they are the key's first occurrence. Summing the flags
    gives the distinct count. A key has at most one row per finest-grain group, so hot keys cause no skew.
    """
    window = Window.partitionBy(key).orderBy(*levels)
    is_first_by_depth = [F.row_number().over(window) == 1]
    for level in levels:
        is_first_by_depth.append(
            is_first_by_depth[-1] | ~F.lag(level).over(window).eqNullSafe(F.col(level))
        )
    first_flags = {
        f"_first_at_{depth}": (F.isnotnull(key) & is_first).cast("int")
        for depth, is_first in enumerate(is_first_by_depth)
    }
    sum_exprs = [F.sum(name).alias(name) for name in (*measures, *first_flags)]
    return (
        df.groupBy(key, *levels)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(first_flags)
        .groupBy(*levels)
        .agg(*sum_exprs)
        .rollup(*levels)
        .agg(*sum_exprs, (len(levels) - F.bit_count(F.grouping_id())).alias("depth"))
        .select(
            "depth",
            *levels,
            F.get(F.array(*first_flags), "depth").alias("distinct"),
            *measures,
        )
    )
