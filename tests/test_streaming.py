"""Test that streaming jobs match the batch results regardless of arrival order or restarts."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from starmart.loads.quarantine import REJECTED_SALES
from starmart.sources.extracts import Extracts
from starmart.storage import compaction
from starmart.storage.store import Store
from starmart.streaming import ingest, totals
from starmart.streaming.runner import REPLAY_BATCHES
from tests.support import (
    assert_df_equal,
    run_reference_sql,
    collect_tuples,
    write_extracts,
)

JOBS = [
    ingest.stream_sales_files,
    totals.stream_daily_sales,
    totals.stream_delivery_performance,
]


def count_published_batches(store: Store) -> int:
    (last_batch_id,) = (
        value
        for name, value in store.manifest().marks.items()
        if name.startswith("stream/")
    )
    return int(last_batch_id) + 1


@pytest.mark.parametrize("job", JOBS)
def test_restarted_stream_matches_reference_sql_and_rerun_is_idempotent(
    spark, awkward, root, job
):
    for _ in range(2):
        assert_df_equal(
            job(spark, awkward, root, drill=True),
            run_reference_sql(awkward, job.__name__),
        )
        assert count_published_batches(Store(spark, root)) == REPLAY_BATCHES


@pytest.mark.parametrize("job", [*JOBS, ingest.stream_upsert_customers])
def test_empty_source_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_streamed_sales_are_loaded_into_fact_table_or_quarantined(
    spark, awkward, dimensions
):
    fact_df = ingest.stream_load_sales(spark, awkward, dimensions.root, drill=True)
    assert_df_equal(fact_df, run_reference_sql(awkward, "stream_load_sales"))
    assert_df_equal(
        dimensions.read(REJECTED_SALES).drop("file_name"),
        run_reference_sql(awkward, "quarantine_sales"),
    )


def test_customer_upsert_keeps_latest_version_and_assigns_contiguous_ids(
    spark, awkward, root
):
    customers_df = ingest.stream_upsert_customers(spark, awkward, root, drill=True)
    assert_df_equal(
        customers_df.drop("customer_id"),
        run_reference_sql(awkward, "current_customers"),
    )
    assert sorted(collect_tuples(customers_df.select("customer_id"))) == [
        (n + 1,) for n in range(customers_df.count())
    ]
    null_key_df = Extracts(spark, awkward)["crm_customers"].filter(
        "coalesce(trim(cst_key), '') = ''"
    )
    assert (
        Store(spark, root).read(ingest.NULL_KEY_CUSTOMERS).count()
        == null_key_df.count()
        > 0
    )


def test_customer_upsert_ignores_late_older_version_and_preserves_ids(
    spark, empty, tmp_path, root
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(name, *versions):
        rows = [
            (record_id, key, first_name, None, None, None, saved_on, "2024-06-01")
            for record_id, key, first_name, saved_on in versions
        ]
        shutil.copy(
            Path(
                write_extracts(tmp_path / name, crm_customers=rows),
                "crm_customers.parquet",
            ),
            landing_dir / name,
        )
        customers_df = ingest.stream_upsert_customers(
            spark, empty, root, str(landing_dir), drill=True
        )
        return sorted(
            collect_tuples(
                customers_df.select("customer_id", "customer_key", "first_name")
            )
        )

    new_date = date(2024, 5, 1)
    old_date = date(2024, 1, 1)
    assert ingest_file(
        "first", (1, "M", "Ana", new_date), (2, "N", "Bo", old_date)
    ) == [(1, "M", "Ana"), (2, "N", "Bo")]
    result = ingest_file(
        "second",
        (3, "m ", "Older", old_date),
        (4, "N", None, new_date),
        (5, "A", "Cy", None),
        (1, "M", "Ana", new_date),
    )
    assert result == [(1, "M", "Ana"), (2, "N", None), (3, "A", "Cy")]


def test_small_batches_are_compacted_without_rewriting_existing_customers(
    spark, sample, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    landing_dir = tmp_path / "landing"
    store = Store(spark, root)
    landing_dir.mkdir()
    shutil.copy(Path(sample, "crm_customers.parquet"), landing_dir)
    initial_count = ingest.stream_upsert_customers(
        spark, sample, root, str(landing_dir)
    ).count()
    (initial_folder,) = store.folders(ingest.CUSTOMER_CHANGES)
    for record_id in range(3):
        row = (
            record_id,
            "NEW",
            f"Name {record_id}",
            None,
            None,
            None,
            None,
            "2026-01-01",
        )
        extract_file = Path(
            write_extracts(tmp_path / str(record_id), crm_customers=[row]),
            "crm_customers.parquet",
        )
        shutil.copy(extract_file, landing_dir / str(record_id))
        customers_df = ingest.stream_upsert_customers(
            spark, sample, root, str(landing_dir)
        )
        assert store.folders(ingest.CUSTOMER_CHANGES)[:-1] == [initial_folder]
    assert collect_tuples(
        customers_df.filter(f"customer_id > {initial_count}")[
            "customer_id", "first_name"
        ]
    ) == [(initial_count + 1, "Name 2")]


@pytest.mark.parametrize("in_place", [False, True])
def test_date_partitioned_extract_is_replayed_or_read_in_place(
    spark, tiny, tmp_path, root, in_place
):
    path = Extracts(spark, str(tmp_path / "source")).path("crm_sales")
    Extracts(spark, tiny)["crm_sales"].write.partitionBy("extracted_on").parquet(path)
    daily_sales_df = totals.stream_daily_sales(
        spark, str(tmp_path / "source"), root, path if in_place else None
    )
    assert_df_equal(daily_sales_df, run_reference_sql(tiny, "stream_daily_sales"))
    assert Path(root, "landing").exists() != in_place
    with pytest.raises(ValueError, match="would come twice"):
        totals.stream_daily_sales(
            spark, str(tmp_path / "source"), root, None if in_place else path
        )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_new_extract_file_is_ingested_on_next_run(
    spark, tiny, empty, tmp_path, root, files
):
    extract_dir = tmp_path / "source" / "crm_sales.parquet"
    extract_dir.mkdir(parents=True)

    def ingest_and_count_lines(source, *file_numbers):
        for file_number in file_numbers:
            shutil.copy(
                Path(source, "crm_sales.parquet"),
                extract_dir / f"{file_number}.parquet",
            )
        return (
            totals.stream_daily_sales(spark, str(extract_dir.parent), root)
            .groupBy()
            .sum("line_count")
            .first()[0]
        )

    assert ingest_and_count_lines(tiny, *range(files)) == 4 * files
    assert ingest_and_count_lines(tiny, files) == 4 * (files + 1)
    with pytest.raises(ValueError, match="0.parquet has changed"):
        ingest_and_count_lines(empty, 0)
