"""Stream files into a store with exactly-once semantics.

Spark's checkpoint fixes which files make up each micro-batch, but Spark reruns a batch whose
completion it did not record. To keep writes idempotent, the store commits the batch ID atomically
with the batch's rows, and batches that are already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmart.model import CONTROL
from starmart.schema import Field, Table, to_ddl, names
from starmart.sources.extracts import SCHEMAS, Extracts
from starmart.sources.lines import list_files, to_spark_path
from starmart.storage.buckets import sortable_scans
from starmart.storage.compaction import compact
from starmart.storage.drills import stopping
from starmart.storage.files import Folder
from starmart.storage.scratch import materialize, get_intermediate_write_options
from starmart.storage.store import Manifest, Store, Transaction

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
# A task reads whole row groups, so replay row groups are kept small enough to sort in memory.
REPLAY_OPTIONS = {
    "parquet.block.row.count.limit": 250_000,
    "parquet.page.row.count.limit": 250_000,
}

# One row per extract file copied to the landing zone, with the subfolder its rows were written to.
LANDED_FILES = Table(
    CONTROL,
    "landed_files",
    (Field("extract"), Field("uri"), Field("file_bytes", "bigint"), Field("subfolder")),
)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame (``rows``) and the function that applies each micro-batch to a store.

    ``name`` identifies the stream's checkpoint and last committed batch ID. Tables in ``appended``
    are compacted between batches, each with its optional ``condense`` function.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"
    appended: Mapping[Table, Callable[[DataFrame], DataFrame] | None] = field(
        default_factory=dict
    )

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at a ``trigger_interval`` such as ``'1 minute'``."""
        progress_key = f"stream/{self.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > int(store.mark(progress_key) or -1):
                with store.transaction() as transaction:
                    self.apply(transaction, batch_df)
                    transaction.mark(progress_key, str(batch_id))
                for table, condense in self.appended.items():
                    compact(store, table, condense)
            elif self.output_mode != "append":
                # Spark saves aggregation state only when the batch is evaluated, so run it through a no-op sink.
                batch_df.write.format("noop").mode("append").save()

        writer = self.rows.writeStream.foreachBatch(process_batch).outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        # Set the scan config here: a query keeps its startup config, and batches are split into tasks before apply runs.
        with sortable_scans(self.rows.sparkSession):
            return writer.option(
                "checkpointLocation", f"{store.root}/_checkpoints/{self.name}"
            ).start()

    def catch_up(self, store: Store, drill: bool = False) -> None:
        """Process all available data and wait for the query to finish.

        With ``drill``, first inject a failure after a batch is committed to the store but before Spark
        checkpoints it, the only point at which a restart could duplicate rows.
        """
        if drill:
            with stopping(
                store, lambda changes: True, after_commit=True
            ) as failing_store:
                self.start(failing_store).awaitTermination()
        self.start(store).awaitTermination()


@dataclass(frozen=True)
class LandingZone:
    """An input folder for a file stream and the maximum number of files per micro-batch.

    Subfolder names are read as partition values unless ``is_nested`` is set.
    """

    folder: str
    files_per_batch: int = FILES_PER_BATCH
    is_nested: bool = False

    @classmethod
    def replay(
        cls,
        store: Store,
        extracts: Extracts,
        name: str,
        write_files: Callable[[DataFrame, str], object],
    ) -> LandingZone:
        """Replay an extract as a file stream. ``write_files`` writes its new files' rows to a folder under the root.

        A subfolder is read only after it is recorded in ``LANDED_FILES``, so partial writes are never visible.
        The extract may gain files, but a landed file that was modified or deleted raises ``ValueError``.
        """
        spark = store.spark
        path = extracts.path(name)
        landing_dir = f"{store.root}/landing/{name}"
        extract_uri = F.lit(Folder(spark, path).uri)
        landed_df = store.read_or_empty(LANDED_FILES).filter(
            F.col("extract") == extract_uri
        )
        files_df = materialize(
            list_files(spark, path).withColumn("extract", extract_uri)
        )
        if changed_file := landed_df.join(
            files_df, ["uri", "file_bytes"], "anti"
        ).first():
            raise ValueError(
                f"{changed_file.uri} has changed or gone since it was streamed; its rows could come twice"
            )
        subfolders = [
            row[0] for row in landed_df.select("subfolder").distinct().collect()
        ]
        new_files_df = files_df.join(landed_df, "uri", "anti")
        if new_paths := [
            to_spark_path(row.uri) for row in new_files_df.select("uri").collect()
        ]:
            subfolders.append(uuid4().hex)
            reader = spark.read.schema(to_ddl(SCHEMAS[name]))
            reader = (
                reader.option("basePath", path)
                if Folder(spark, path).is_folder
                else reader
            )
            write_files(reader.parquet(*new_paths), f"{landing_dir}/{subfolders[-1]}")
            store.append(
                LANDED_FILES,
                new_files_df.withColumn("subfolder", F.lit(subfolders[-1])),
            )
        folder_glob = f"{landing_dir}/{{{','.join(subfolders) or 'none'}}}"
        file_count = (
            len(spark.read.text(folder_glob, recursiveFileLookup=True).inputFiles())
            if subfolders
            else 0
        )
        return cls(
            folder_glob,
            min(max(ceil(file_count / REPLAY_BATCHES), 1), FILES_PER_BATCH),
            is_nested=True,
        )

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=self.is_nested
        )


def read_extract_stream(
    extracts: Extracts, name: str, store: Store, folder: str | None
) -> DataFrame:
    """Stream a CRM extract from Parquet files arriving in ``folder``, or replay it if no folder is given.

    A replay copies the extract's new rows, partitioned into consecutive ranges of extraction dates. To read
    a large extract in place, pass its own path as ``folder``. A store root cannot mix these two modes.
    """
    extract_uri = Folder(extracts.spark, extracts.path(name)).uri
    if not folder or Folder(extracts.spark, folder).uri == extract_uri:
        _enforce_single_ingest_mode(
            store, extract_uri, "read in place" if folder else "replayed"
        )
    landing = (
        LandingZone(folder)
        if folder
        else LandingZone.replay(store, extracts, name, _write_replay_batches)
    )
    fields = SCHEMAS[name]
    return (
        landing.reader(extracts.spark)
        .schema(to_ddl(fields))
        .parquet(landing.folder)
        .select(*names(fields))
    )


def _enforce_single_ingest_mode(store: Store, extract_uri: str, mode: str) -> None:
    mode_key = f"streamed/{extract_uri}"
    if store.mark(mode_key) is None:
        store.commit(Manifest(marks={mode_key: mode}))
    elif store.mark(mode_key) != mode:
        raise ValueError(
            f"{extract_uri} was {store.mark(mode_key)}, so its rows would come twice if it were {mode}"
        )


def _write_replay_batches(rows: DataFrame, folder: str) -> None:
    day = F.unix_date("extracted_on")
    probabilities = [batch / REPLAY_BATCHES for batch in range(1, REPLAY_BATCHES)]
    boundaries = rows.select(day.alias("day")).approxQuantile(
        "day", probabilities, 0.01
    )
    batch_index = sum(
        ((day > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    options = get_intermediate_write_options(rows) | REPLAY_OPTIONS
    rows.withColumn("delivery", batch_index).write.partitionBy("delivery").options(
        **options
    ).parquet(folder)
