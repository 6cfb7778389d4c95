"""Table constraint validation: row-level checks and table-level uniqueness and foreign key checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import or_zero
from starmart.functions.text import join_true_condition_names
from starmart.operators.joins import prefilter_by_keys, union_all
from starmart.operators.sizes import fits_broadcast
from starmart.schema import ForeignKey, Table

REASONS = "reasons"

ViolationConditions = Mapping[str, Column]
TableReader = Callable[[Table], DataFrame]
KeyRanges = Mapping[Table, range | None]


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints. ``counts`` holds the number of violating rows per rule."""

    def __init__(self, table: Table, counts: Mapping[str, int]) -> None:
        self.counts = dict(sorted(counts.items()))
        summary = "; ".join(
            f"{rule}: {count} rows" for rule, count in self.counts.items()
        )
        super().__init__(f"{table.name} refuses the rows ({summary})")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. Missing columns get their default value, or null."""
    input_types = dict(df.dtypes)
    columns = []
    for field in table.fields:
        if input_types.get(field.name) == field.type:
            columns.append(field.name)
        else:
            value = (
                F.col(field.name) if field.name in input_types else F.lit(field.default)
            )
            columns.append(value.cast(field.type).alias(field.name))
    return df.select(*columns)


def build_field_checks(table: Table, columns: Iterable[str]) -> dict[str, Column]:
    """Build named, non-nullable conditions that flag missing or too-long values in ``columns`` of ``table``."""
    columns = set(columns)
    checks = {}
    for field in table.fields:
        if field.name in columns and field.required:
            checks[f"{field.name}_missing"] = F.isnull(field.name)
        if field.name in columns and field.max_length:
            checks[f"{field.name}_too_long"] = F.isnotnull(field.name) & (
                F.length(field.name) > field.max_length
            )
    return checks


def any_check_failed(checks: ViolationConditions) -> Column:
    """Return a condition that is true when a row fails at least one of ``checks``."""
    return reduce(or_, checks.values())


def screen(df: DataFrame, checks: ViolationConditions) -> DataFrame:
    """Add a ``reasons`` column listing the ``checks`` each row fails. It is empty for valid rows."""
    return df.withColumn(REASONS, join_true_condition_names(checks))


def get_valid_rows(screened_df: DataFrame) -> DataFrame:
    """Return the screened rows that passed every check."""
    return screened_df.filter(F.col(REASONS) == "").drop(REASONS)


def get_rejected_rows(screened_df: DataFrame) -> DataFrame:
    """Return the screened rows that failed a check, with their reject reasons."""
    return screened_df.filter(F.col(REASONS) != "")


def raise_if_rejected(screened_df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` if any screened row failed a check."""
    counts_df = (
        get_rejected_rows(screened_df)
        .select(F.explode(F.split(REASONS, ",")).alias("rule"))
        .groupBy("rule")
        .count()
    )
    _raise_if_violations(table, counts_df)


def profile_foreign_keys(df: DataFrame, table: Table, read: TableReader) -> DataFrame:
    """Compute ``child_rows``, ``null_rows``, ``orphan_rows`` and ``parents_used`` for each foreign key."""
    return (
        _count_foreign_key_values(df, table.foreign_keys, read)
        .groupBy("fk_name")
        .agg(
            F.sum("count").alias("child_rows"),
            _count_rows_where(F.isnull("value")).alias("null_rows"),
            _count_rows_where(F.isnotnull("value") & F.isnull("found")).alias(
                "orphan_rows"
            ),
            F.count("found").alias("parents_used"),
        )
    )


def get_contiguous_key_range(df: DataFrame, table: Table) -> range | None:
    """Return the range of the stored rows' ``key_ordinal`` values if they are consecutive integers, else None."""
    ordinal = _key_ordinal_expr(table, table.primary_key)
    min_key, max_key, key_count, row_count = df.agg(
        F.min(ordinal), F.max(ordinal), F.count(ordinal), F.count("*")
    ).first()
    return (
        range(min_key, max_key + 1)
        if isinstance(min_key, int) and max_key - min_key + 1 == key_count == row_count
        else None
    )


def find_violations(
    df: DataFrame,
    table: Table,
    read: TableReader,
    existing_df: DataFrame | None = None,
    ranges: KeyRanges | None = None,
    is_new: Column | None = None,
) -> DataFrame:
    """Return a ``rule`` and ``count`` for each constraint of ``table`` that ``df`` violates.

    ``read`` loads parent tables. A parent with a range from ``get_contiguous_key_range`` in ``ranges``
    isn't read: a bounds check during the scan validates its foreign keys. Unique keys must also not
    collide with those in ``existing_df``. With ``is_new``, rows that don't match it are treated as existing.
    """
    checks = build_field_checks(table, table.columns)
    keys_to_join = []
    for key in table.foreign_keys:
        if key_range := (ranges or {}).get(key.parent):
            is_in_range = (
                _key_ordinal_expr(key.parent, key.column)
                .between(key_range[0], key_range[-1])
                .eqNullSafe(True)
            )
            checks[key.name] = F.isnotnull(key.column) & ~is_in_range
        else:
            keys_to_join.append(key)
    violation_dfs = []
    if checks:
        failed_rule = F.explode(F.split(join_true_condition_names(checks), ","))
        violation_dfs.append(
            df.filter(any_check_failed(checks)).select(
                failed_rule.alias("rule"), F.lit(1).alias("count")
            )
        )
    if is_new is None:
        violation_dfs += _find_duplicate_keys(df, table, existing_df)
    else:
        all_existing_df = df.filter(~is_new.eqNullSafe(True))
        all_existing_df = (
            all_existing_df
            if existing_df is None
            else all_existing_df.unionByName(existing_df)
        )
        violation_dfs += _find_duplicate_keys(df.filter(is_new), table, all_existing_df)
    if keys_to_join:
        violation_dfs.append(_find_orphans(df, keys_to_join, read))
    return union_all(violation_dfs).groupBy("rule").agg(F.sum("count").alias("count"))


def enforce_constraints(
    df: DataFrame,
    table: Table,
    read: TableReader,
    existing_df: DataFrame | None = None,
    ranges: KeyRanges | None = None,
    is_new: Column | None = None,
) -> None:
    """Raise ``ConstraintViolation`` if ``find_violations`` reports any violations."""
    _raise_if_violations(
        table, find_violations(df, table, read, existing_df, ranges, is_new)
    )


def enforce_referential_integrity(
    table: Table, parent: Table, read: TableReader
) -> None:
    """Raise ``ConstraintViolation`` if ``table`` references a row missing from ``parent``, e.g. after a delete."""
    foreign_keys = [key for key in table.foreign_keys if key.parent == parent]
    _raise_if_violations(
        table,
        _find_orphans(read(table), foreign_keys, read)
        .groupBy("rule")
        .agg(F.sum("count")),
    )


def _key_ordinal_expr(table: Table, column: str) -> Column:
    return F.expr(table.key_ordinal.format(key=f"`{column}`"))


def _find_duplicate_keys(
    df: DataFrame, table: Table, existing_df: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield duplicate counts per unique key. If ``df`` is small, only matching ``existing_df`` keys are shuffled."""
    key_columns = dict.fromkeys(column for key in table.unique_keys for column in key)
    can_broadcast = existing_df is not None and fits_broadcast(df.select(*key_columns))
    for key in table.unique_keys:
        keys_df = df.select(*key)
        if existing_df is not None:
            existing_keys_df = existing_df.select(*key)
            if can_broadcast:
                key_hashes_df = F.broadcast(df.select(F.xxhash64(*key).alias("_named")))
                existing_keys_df = existing_keys_df.join(
                    key_hashes_df, F.xxhash64(*key) == F.col("_named"), "semi"
                )
            keys_df = keys_df.union(existing_keys_df)
        duplicates_df = keys_df.groupBy(*key).count().filter("count > 1")
        yield duplicates_df.select(
            F.lit(f"{'_'.join(key)}_repeated").alias("rule"), "count"
        )


def _find_orphans(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], read: TableReader
) -> DataFrame:
    value_counts_df = _count_foreign_key_values(df, foreign_keys, read)
    return value_counts_df.filter("value IS NOT NULL AND found IS NULL").selectExpr(
        "fk_name AS rule", "count"
    )


def _count_foreign_key_values(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], read: TableReader
) -> DataFrame:
    """Count rows per ``fk_name`` and ``value``, and flag whether the value was ``found`` in the parent table.

    All foreign keys are counted in one scan, and only their distinct values are joined to the parents.
    """
    parents = list(dict.fromkeys(key.parent for key in foreign_keys))
    value_counts_df = (
        df.select(
            F.posexplode(F.array(*(key.column for key in foreign_keys))).alias(
                "link", "value"
            )
        )
        .groupBy("link", "value")
        .count()
        .withColumn("fk_name", F.get(F.lit([key.name for key in foreign_keys]), "link"))
        .withColumn(
            "parent",
            F.get(F.lit([parents.index(key.parent) for key in foreign_keys]), "link"),
        )
    )
    parent_keys_df = union_all(
        read(parent).selectExpr(
            f"{index} AS parent", f"`{parent.primary_key}` AS value", "true AS found"
        )
        for index, parent in enumerate(parents)
    )
    return value_counts_df.join(
        prefilter_by_keys(parent_keys_df, value_counts_df.select("parent", "value")),
        ["parent", "value"],
        "left",
    )


def _count_rows_where(condition: Column) -> Column:
    return or_zero(F.sum(F.when(condition, F.col("count"))))


def _raise_if_violations(table: Table, rule_counts_df: DataFrame) -> None:
    if counts := dict(rule_counts_df.collect()):
        raise ConstraintViolation(table, counts)
