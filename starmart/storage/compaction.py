"""Compaction that bounds a table's folder count as batches are appended."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.schema import Table
from starmart.storage.store import Store

MAX_FOLDERS = 8


def compact(
    store: Store,
    table: Table,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge the newest folders of each partition that has more than ``MAX_FOLDERS``.

    An older folder is included only if it is no larger than the newer ones combined, so large folders
    are rarely rewritten. ``deduplicate`` may drop rows superseded by other rows in the merged folders.
    """
    folders_by_partition: dict[str, list[str]] = {}
    for folder in store.folders(table) if store.has(table) else []:
        folders_by_partition.setdefault(folder.partition("/")[2], []).append(folder)
    folders_to_merge = []
    for folders in (
        group for group in folders_by_partition.values() if len(group) > MAX_FOLDERS
    ):
        sizes = [store.folder.size(f"{table.path}/{folder}") for folder in folders]
        merge_start = MAX_FOLDERS - 1
        while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        folders_to_merge += folders[merge_start:]
    if folders_to_merge:
        with store.transaction() as transaction:
            df = store.scan(table, folders_to_merge).select(*table.columns)
            transaction.replace_folders(
                table, folders_to_merge, deduplicate(df) if deduplicate else df
            )
