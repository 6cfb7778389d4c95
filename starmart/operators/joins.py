"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    fits_hash_tables,
    get_shuffle_partitions,
    sample_for_planning,
)
from starmart.storage.buckets import materialize_bucketed

# Maximum number of keys to salt. Any other key holds under 1% of the rows and is left to Spark's
# adaptive skew handling.
SALTED_KEYS = 100
# Hot keys are salted into splits this many times smaller than a task, since hashing distributes them unevenly.
SALT_SPLITS_PER_TASK = 32
# Prefilter the lookup table only if it is at least this many times larger than the keys being looked up.
PREFILTER_SIZE_RATIO = 4
# Push down up to this many values as an IN list; beyond that, push down their min/max range.
MAX_PUSHDOWN_VALUES = 1000


def count_top_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[dict[int, int], int]:
    """Return row counts for the ``limit`` most frequent ``keys``, keyed by ``xxhash64``, and the total row count."""
    counts_df = (
        df.select(F.xxhash64(*keys).alias("fingerprint")).rollup("fingerprint").count()
    )
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "fingerprint").limit(limit + 1).collect()
    )
    return top_counts, top_counts.pop(None, 0)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    spread_by: Sequence[str] = (),
    keys_from: DataFrame | None = None,
    buckets: int = 0,
    clustered: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, with a left, inner, semi or anti join.

    ``lookup_df`` is broadcast if it is small enough. If ``df`` is the small side, ``lookup_df`` is first
    filtered to its keys. Otherwise both sides are shuffled: each hot key is salted in proportion to
    its share of the rows, and only the lookup rows for those keys are replicated. Filter ``df``
    beforehand, as Spark can't push predicates down past the salt column.

    ``where`` is an additional join condition. ``spread_by`` lists columns that vary within a key, for
    finer salting than by input partition alone. ``keys_from`` is a cheaper DataFrame containing all the
    keys of ``df``, so that inspecting them doesn't recompute upstream joins.

    With ``buckets`` (see ``get_bucket_count``), sides that would be shuffled are written to that many
    buckets instead. The write is eager and includes every column, so drop unused columns beforehand.
    The result can then be read repeatedly without a shuffle. If ``clustered``, rows matching the same
    lookup row are adjacent within their bucket, so the repeated columns compress well in downstream files.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(f"both sides of a lookup need the same types for {keys}")

    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, where)
    keys_df = (df if keys_from is None else keys_from).select(*keys)
    if _should_prefilter(lookup_df, keys_df):
        lookup_df = _broadcast_semi_join(lookup_df, keys_df)
        if not buckets:
            return _join(df, lookup_df, keys, how, where)

    num_tasks = buckets or get_shuffle_partitions(df)
    num_salts = _estimate_salts_per_key(keys_df, num_tasks)
    # The partition ID spreads even identical rows across salts, and is stable across task retries.
    salt = F.pmod(
        F.spark_partition_id() + F.hash(*keys, *spread_by).cast("bigint"), num_salts
    ).cast("int")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df, keys = df.withColumn("_salt", salt), [*keys, "_salt"]
    if buckets:
        salted_df = materialize_bucketed(salted_df, keys, buckets)
        replicated_df = materialize_bucketed(replicated_df, keys, buckets)
    if buckets and clustered:
        replicated_df = replicated_df.hint("merge")
    elif fits_hash_tables(lookup_df, num_tasks):
        replicated_df = replicated_df.hint("shuffle_hash")
    return _join(salted_df, replicated_df, keys, how, where).drop("_salt")


def prefilter_by_keys(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``lookup_df`` to the keys in ``keys_df`` if that avoids a large shuffle; otherwise return it unchanged.

    An outer or anti join can't broadcast its preserved side. Without this filter, every small batch
    would shuffle a whole dimension.
    """
    return (
        _broadcast_semi_join(lookup_df, keys_df)
        if _should_prefilter(lookup_df, keys_df) and not fits_broadcast(lookup_df)
        else lookup_df
    )


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of ``column`` in ``keys_df``.

    It uses literals, because only those can be pushed down to file statistics and Bloom filters.
    """
    values = [row[0] for row in keys_df.select(column).take(MAX_PUSHDOWN_VALUES + 1)]
    if len(values) <= MAX_PUSHDOWN_VALUES:
        return F.col(column).isin(set(values))
    return F.col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())


def project_dimension_role(
    dimension_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select and rename the columns in ``column_mapping`` for one role of a role-playing dimension."""
    return dimension_df.select(*column_mapping).toDF(*column_mapping.values())


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose key is not in ``existing_df``. Expects one incoming row per key."""
    return incoming_df.join(
        prefilter_by_keys(existing_df.select(*keys), incoming_df.select(*keys)),
        list(keys),
        "anti",
    )


def with_child_aggregates(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates of each parent's children. Children are aggregated first, so the join is one-to-one.

    A parent without children gets 0 for counts and null for other aggregates.
    """
    summary_df = child_df.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    non_nullable_columns = [
        name for name in aggregates if not summary_df.schema[name].nullable
    ]
    return parent_df.join(summary_df, key, "left").fillna(0, non_nullable_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _should_prefilter(lookup_df: DataFrame, keys_df: DataFrame) -> bool:
    return estimate_size_bytes(keys_df) * PREFILTER_SIZE_RATIO <= estimate_size_bytes(
        lookup_df
    ) and fits_broadcast(keys_df)


def _broadcast_semi_join(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_df.join(F.broadcast(keys_df.distinct()), keys_df.columns, "semi")


def _estimate_salts_per_key(keys_df: DataFrame, num_tasks: int) -> Column:
    """Estimate the number of salt values per key from a sample. A poor estimate affects only performance."""
    keys = keys_df.columns
    counts, sample_size = count_top_keys(
        sample_for_planning(keys_df), keys, SALTED_KEYS
    )
    num_splits = SALT_SPLITS_PER_TASK * num_tasks
    hot_key_salts = {
        key: ceil(num_splits * count / sample_size)
        for key, count in counts.items()
        if num_splits * count > sample_size
    }
    if not hot_key_salts:
        return F.lit(1)
    salt_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_key_salts.items())})"
    )
    return F.coalesce(F.try_element_at(salt_map, F.xxhash64(*keys)), F.lit(1))


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return df.join(lookup_df, keys, how)
    key_aliases = {key: f"_member_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key) == F.col(alias) for key, alias in key_aliases.items()), where
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
