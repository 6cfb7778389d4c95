"""Test CSV ingestion and export. The malformed lines are synthetic test data."""

import csv
from datetime import date
from decimal import Decimal
from math import sqrt
from pathlib import Path

import pytest

from starmart.plans.marts import ExtractMart
from starmart.schema import Field
from starmart.session import create_literal_df
from starmart.sources import feeds
from starmart.sources.exports import export_sorted, export_sorted_sales, sample_orders
from starmart.sources.extracts import Extracts
from starmart.sources.feeds import LAYOUTS, land_feed, read_extract
from starmart.sources.lines import list_deliveries
from tests.awkward import FILE_NAMES
from tests.support import (
    assert_df_equal,
    collect_multiset,
    run_sql,
    run_reference_sql,
    collect_tuples,
    write_extracts,
)


@pytest.mark.parametrize(
    "job",
    [
        feeds.read_product_files,
        feeds.read_category_files,
        feeds.read_customer_files,
        feeds.read_sales_files,
        feeds.read_erp_files,
        export_sorted_sales,
    ],
)
def test_job_matches_reference_sql(spark, awkward, empty, job):
    for source in (awkward, empty):
        assert_df_equal(job(spark, source), run_reference_sql(source, job.__name__))


def test_read_extract_preserves_raw_values_and_malformed_lines(spark, tmp_path):
    header = "\ufeffANY,header\r\n"
    body = '7,AB-CD-1, "Rope",12,R ,2011-07-01,2007-12-28\r\n\r\n  \r\n8,,,1.234,,,\r\n9,,,,,,'
    (tmp_path / "products.csv").write_bytes((header + body).encode())
    assert collect_tuples(read_extract(spark, str(tmp_path), LAYOUTS["products"])) == [
        (
            "products.csv",
            7,
            "AB-CD-1",
            ' "Rope"',
            Decimal(12),
            "R ",
            date(2011, 7, 1),
            date(2007, 12, 28),
            None,
        ),
        ("products.csv", *[None] * 7, "  "),
        ("products.csv", *[None] * 7, "8,,,1.234,,,"),
        ("products.csv", 9, *[None] * 7),
    ]


def test_cost_history_builds_from_product_and_category_files(spark, tmp_path):
    versions = [
        "1,AB-CD-1,Rope,12,R ,2011-07-01,2007-12-28",
        "2,AB-CD-1,Rope,,R ,2012-07-01,",
    ]
    (tmp_path / "products.csv").write_text("\r\n".join(["header", *versions]))
    (tmp_path / "categories.csv").write_text("header\r\nAB_XY,Gear,Ropes,No")
    extracts = Extracts(
        spark,
        crm_products=feeds.read_product_files(
            spark, "", str(tmp_path / "products.csv")
        ),
        erp_categories=feeds.read_category_files(
            spark, "", str(tmp_path / "categories.csv")
        ),
        category_aliases=create_literal_df(
            spark, [("AB_CD", "AB_XY")], "alias_code string, category_code string"
        ),
    )
    assert collect_tuples(
        ExtractMart(extracts).costs().orderBy("price_start_date")
    ) == [
        (
            "AB-CD-1",
            "Rope",
            "R",
            "Gear",
            "Ropes",
            Decimal(12),
            False,
            date(2011, 7, 1),
            date(2012, 6, 30),
        ),
        ("AB-CD-1", "Rope", "R", "Gear", "Ropes", None, True, date(2012, 7, 1), None),
    ]


def test_only_header_is_skipped_when_file_has_multiple_splits(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text(
        "".join(f"{number}\n" for number in range(-1, 30_000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 70_000)
    try:
        numbers_df = read_extract(
            spark, str(tmp_path), (Field("n", "int"),), rename={"n": "number"}
        ).select("number")
        assert sorted(collect_tuples(numbers_df)) == [
            (number,) for number in range(30_000)
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_header_is_skipped_before_filtering_when_files_share_a_task(
    spark, tmp_path
):
    row_counts = {f"{number}.csv": number % 4 for number in range(40)}
    for name, row_count in row_counts.items():
        (tmp_path / name).write_text(
            "\n".join(["" if row_count == 2 else "-1", *map(str, range(row_count))])
        )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        numbers_df = read_extract(spark, str(tmp_path), (Field("n", "int"),)).select(
            "file_name", "n"
        )
        expected = sorted(
            (name, number)
            for name, row_count in row_counts.items()
            for number in range(row_count)
        )
        assert (
            sorted(collect_tuples(numbers_df))
            == sorted(collect_tuples(numbers_df.filter("n >= 0")))
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_large_file_round_trips_through_part_files(spark, awkward, root):
    land_feed(
        Extracts(spark, awkward)["extract_lines"], "sales", root, lines_per_part=40
    )
    part_counts = dict(
        collect_tuples(list_deliveries(spark, root).groupBy("file_name").count())
    )
    assert all(part_counts[name] == 3 for name in FILE_NAMES)
    assert_df_equal(
        read_extract(spark, root, LAYOUTS["sales"]),
        run_reference_sql(awkward, "delivered_sales"),
    )


def test_export_is_globally_sorted_in_file_name_order(spark, many_partitions, root):
    export_sorted(
        spark.range(5000).selectExpr("hash(id) % 50 AS value"), ["value"], root
    )
    files = sorted(Path(root).glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    values = [int(row["value"]) for row in rows]
    assert len(files) > 1 and values == sorted(values)
    assert [int(row["position"]) for row in rows] == list(range(1, 5001))


def test_sampling_keeps_complete_orders_at_expected_rate_independent_of_other_rows(
    spark, sample, tmp_path
):
    sampled_df = sample_orders(spark, sample)
    sampled_order_ids = {
        order_id for (order_id,) in collect_tuples(sampled_df.select("order_id"))
    }
    lines = collect_tuples(
        run_sql(
            sample,
            f"SELECT upper(trim(sls_ord_num)), {', '.join(sampled_df.columns[1:])} FROM crm_sales",
        )
    )
    order_count = len({line[0] for line in lines} - {None, ""})
    assert abs(len(sampled_order_ids) - 0.05 * order_count) <= sqrt(order_count)
    assert sorted(collect_tuples(sampled_df), key=str) == sorted(
        (line for line in lines if line[0] in sampled_order_ids), key=str
    )

    subset_lines = collect_tuples(
        run_sql(
            sample,
            "SELECT * FROM crm_sales WHERE year(order_date) = 2020 ORDER BY product_key",
        )
    )
    resampled_df = sample_orders(
        spark, write_extracts(tmp_path, crm_sales=subset_lines)
    ).select("order_id")
    assert {
        order_id for (order_id,) in collect_tuples(resampled_df)
    } == sampled_order_ids & {str(line[0]).strip().upper() for line in subset_lines}
    assert collect_multiset(sample_orders(spark, sample, seed=2)) != collect_multiset(
        sampled_df
    )
