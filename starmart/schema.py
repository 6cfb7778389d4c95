"""Declarative table definitions: columns, constraints and file layout.

Parquet enforces none of this. A single definition drives schema conformance, validation, writes and
reads, so the same operators work for both warehouse tables and user-defined tables.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when a writer omits the column, not to explicit nulls."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: bool | int | str | None = None
    # Base columns whose sum is usually close to this column, so it can be delta-encoded against them.
    near: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` must be null or reference a primary key of ``parent``."""

    name: str
    column: str
    parent: Table


@dataclass(frozen=True)
class Partition:
    """A table's partition column and the SQL expression that computes it."""

    name: str
    type: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition``, ``sort_by`` and ``bloom_filters`` enable data skipping in place of indexes.

    ``key_ordinal`` is a SQL expression over ``{key}`` that maps all possible primary keys to
    consecutive integers, and any other value to null.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    business_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition: Partition | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    key_ordinal: str = "{key}"

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def path(self) -> str:
        """The table's path relative to the store root."""
        return f"{self.namespace}/{self.name}"

    @property
    def bases(self) -> dict[str, tuple[str, ...]]:
        """A mapping from each column that declares ``near`` to its base columns for delta encoding."""
        return {field.name: field.near for field in self.fields if field.near}

    @property
    def parents(self) -> list[Table]:
        return list(dict.fromkeys(key.parent for key in self.foreign_keys))

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        primary = (self.primary_key,) if self.primary_key else ()
        return [key for key in (primary, self.business_key) if key]

    @property
    def has_constraints(self) -> bool:
        has_field_constraints = any(
            field.required or field.max_length for field in self.fields
        )
        return has_field_constraints or bool(self.unique_keys or self.foreign_keys)


def names(fields: tuple[Field, ...]) -> list[str]:
    """Return the names of ``fields``, in order."""
    return [field.name for field in fields]


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format ``fields`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)
