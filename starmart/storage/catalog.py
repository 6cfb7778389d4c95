"""Expose stored tables as SQL views.

A published view is recorded in its root's manifest and refreshed by every later commit to that root,
from any job or application. Views are replaced one at a time, so a query planned during a refresh
may see a parent table's new rows alongside a child table's old ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from hashlib import sha256
from typing import TYPE_CHECKING

from starmart.schema import Table

if TYPE_CHECKING:
    from starmart.storage.store import Store

_VIEW_PREFIX = "view/"
_DEFAULT_VIEW_QUERY = "SELECT * FROM {stored}"


def create_views(
    store: Store,
    tables: Iterable[Table],
    database: str | None = None,
    queries: Mapping[Table, str] | None = None,
) -> None:
    """Create temporary views over the current snapshot of ``tables``, including their partition columns.

    If ``database`` is given, publish persistent catalog views instead. These track all later loads
    until another root takes ownership of them. ``queries`` overrides a table's view definition: the
    query selects from ``{stored}`` and may reference earlier views using ``{prefix}``.
    """
    snapshot = store.snapshot()
    prefix = f"{_quote_identifier(database)}." if database else ""
    queries = {
        table: (queries or {}).get(table, _DEFAULT_VIEW_QUERY)
        for table in filter(snapshot.has, tables)
    }
    if not database:
        for table, query in queries.items():
            stored_df = snapshot.scan(table, snapshot.folders(table)).select(
                *_get_column_types(table)
            )
            store.spark.sql(
                query.replace("{prefix}", ""), stored=stored_df
            ).createOrReplaceTempView(table.name)
        return

    with store.transaction() as transaction:
        for table, query in queries.items():
            view = {
                "root": store.folder.uri,
                "database": database,
                "path": table.path,
                "columns": _get_column_types(table),
                "query": query.replace("{prefix}", prefix),
            }
            transaction.mark(
                f"{_VIEW_PREFIX}{prefix}{_quote_identifier(table.name)}",
                json.dumps(view),
            )
    refresh_views(store.snapshot(), take_over=database)


def refresh_views(snapshot: Store, take_over: str | None = None) -> None:
    """Update every view published from this root to match ``snapshot``.

    A view's comment records its root and a hash of its SQL. Up-to-date views are skipped, as are
    views owned by another root unless they are in the ``take_over`` database. A copied root does
    not inherit the original's views.
    """
    spark = snapshot.spark
    manifest = snapshot.manifest()
    for key in (key for key in manifest.marks if key.startswith(_VIEW_PREFIX)):
        name = key.removeprefix(_VIEW_PREFIX)
        view = json.loads(manifest.marks[key])
        root = snapshot.folder.uri
        if view["root"] != root:
            continue
        source_sql = _build_live_partitions_sql(
            f"{root}/{view['path']}", manifest.tables[view["path"]], view["columns"]
        )
        query = view["query"].replace("{stored}", f"({source_sql})")
        comment = f"{root} {sha256(query.encode()).hexdigest()}"
        existing_comment = (
            (spark.catalog.getTable(name).description or "")
            if spark.catalog.tableExists(name)
            else f"{root} "
        )
        if existing_comment != comment and (
            existing_comment.rpartition(" ")[0] == root or view["database"] == take_over
        ):
            location = _quote_literal(f"{root}/_catalog")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(view['database'])} LOCATION {location}"
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_literal(comment)} AS {query}"
            )


def _get_column_types(table: Table) -> dict[str, str]:
    return {
        field.name: field.type for field in (*table.fields, table.partition) if field
    }


def _build_live_partitions_sql(
    base: str, folders: list[str], column_types: Mapping[str, str]
) -> str:
    """Build a SQL query that unions the live partitions of each write."""
    partitions_by_write: dict[str, list[str]] = {}
    for folder in folders:
        write_folder, _, partition = folder.partition("/")
        partitions_by_write.setdefault(write_folder, []).append(partition)
    projection = ", ".join(
        f"CAST({_quote_identifier(column) if partitions_by_write else 'NULL'} AS {dtype}) AS {_quote_identifier(column)}"
        for column, dtype in column_types.items()
    )
    selects = []
    for write_folder, partitions in partitions_by_write.items():
        column, values = partitions[0].partition("=")[0], (
            _quote_literal(spec.partition("=")[2]) for spec in partitions
        )
        partition_filter = (
            f"string({_quote_identifier(column)}) IN ({', '.join(values)})"
            if column
            else "true"
        )
        selects.append(
            f"SELECT {projection} FROM parquet.{_quote_identifier(f'{base}/{write_folder}')} WHERE {partition_filter}"
        )
    return " UNION ALL ".join(selects) or f"SELECT {projection} WHERE false"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
