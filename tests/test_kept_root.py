"""Tests for repeated loads into one warehouse root, across source additions, source changes and rebuilds."""

import shutil
from dataclasses import replace
from datetime import date

import pytest
from starmart.loads.appends import append_sales_batches, load_sales_files
from starmart.loads.rebuild import rebuild_warehouse
from starmart.loads.removals import archive_old_sales, merge_duplicate_customers
from starmart.loads.tables import Load
from starmart.model import FACT_SALES
from starmart.operators.constraints import ConstraintViolation
from starmart.reports.standard import sales_detail
from starmart.storage.store import Store
from starmart.streaming.ingest import stream_load_sales
from tests.support import run_reference_sql, collect_tuples, write_extracts
from tests.tiny import TINY_EXTRACTS

LATER_DATE = date(2025, 9, 1)


def sale(
    order, customer_key="M", order_date="2024-01-20", arrived="2025-09-02", shipped=None
):
    return (
        order,
        customer_key,
        "AB-CD-1",
        order_date,
        shipped or order_date,
        order_date,
        1,
        "10.00",
        "10.00",
        arrived,
    )


def customer(record_id, customer_key, first_name="Cy"):
    return (
        record_id,
        customer_key,
        first_name,
        "Reed",
        "F",
        "S",
        "2025-09-02",
        "2025-09-02",
    )


# Pre-2020 sales added to the tiny dataset. Only the first two orders fall entirely before 2020.
OLD_SALES = [
    sale("OLD", "Z", "2019-05-01", "2020-01-09"),
    sale("OLD", "Z", "2019-05-01", "2020-01-09"),
    sale("PAST", "M", "2019-06-01", "2020-01-09"),
    sale("SLOW", "M", "2019-06-01", "2020-01-09", shipped="2020-01-01"),
    sale("1", "A", "2019-07-01", "2020-01-09"),
]
BASE_EXTRACTS = TINY_EXTRACTS | {
    "crm_sales": TINY_EXTRACTS["crm_sales"] + OLD_SALES,
    "crm_customers": [
        *TINY_EXTRACTS["crm_customers"],
        (3, "Z", "Di", "Moss", "F", "S", "2019-01-01", "2019-01-01"),
    ],
}


def write_extended_extracts(directory, **extra_rows):
    return write_extracts(
        directory,
        **BASE_EXTRACTS
        | {
            name: BASE_EXTRACTS.get(name, []) + rows
            for name, rows in extra_rows.items()
        }
    )


@pytest.fixture(scope="module")
def business(tmp_path_factory):
    return write_extended_extracts(tmp_path_factory.mktemp("business"))


@pytest.fixture(scope="module")
def built(spark, business, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    rebuild_warehouse(spark, business, root)
    return root


@pytest.fixture
def store(spark, built, root):
    return Store(spark, shutil.copytree(built, root))


def get_added_orders(store):
    return sorted(
        order_id
        for (order_id,) in collect_tuples(store.read(FACT_SALES).select("order_id"))
        if order_id.startswith("N")
    )


def test_append_loads_only_new_arrival_dates_regardless_of_batch_boundaries(
    spark, store, tmp_path
):
    def run_append(sales, starts, **kwargs):
        source = write_extracts(tmp_path / "in", crm_sales=sales)
        return append_sales_batches(spark, source, store.root, starts, **kwargs)

    sales = [
        sale("N1"),
        sale("N2", arrived="2025-09-03"),
        sale("N3", "nobody", arrived="2025-09-03"),
    ]
    run_append(sales[:1], [])
    with pytest.raises(ConstraintViolation, match="customer: 1 rows"):
        run_append(sales, [], on_violation="fail")
    assert sorted(
        row[:4] for row in collect_tuples(run_append(sales, [LATER_DATE]))
    ) == [(1, 0, 0, 0), (2, 3, 2, 1)]
    with pytest.raises(ValueError, match="other lines than were loaded for 2025-09-02"):
        run_append([*sales, sale("N4")], [])
    assert get_added_orders(store) == ["N1", "N2"]


def test_same_file_name_in_different_date_directories_is_loaded_separately(
    spark, business, store, tmp_path
):
    def write_and_load(arrival_date, *order_ids):
        (tmp_path / "in" / arrival_date).mkdir(parents=True, exist_ok=True)
        lines = (",".join(map(str, sale(order_id)[:-1])) for order_id in order_ids)
        (tmp_path / "in" / arrival_date / "sales.csv").write_text(
            "\n".join(["header", *lines])
        )
        return load_sales_files(
            spark, business, store.root, str(tmp_path / "in")
        ).select("file_name", "loaded_lines")

    write_and_load("2025-08-01", "N1")
    assert sorted(collect_tuples(write_and_load("2025-08-02", "N2"))) == [
        ("2025-08-01/sales.csv", 1),
        ("2025-08-02/sales.csv", 1),
    ]
    with pytest.raises(ValueError, match="2025-08-02/sales.csv had"):
        write_and_load("2025-08-02", "N2", "N3")
    assert get_added_orders(store) == ["N1", "N2"]


def test_rebuild_allows_reloading_other_sources_but_rejects_its_own(
    spark, business, store, tmp_path
):
    batch_source = write_extracts(tmp_path / "delivery", crm_sales=[sale("N1")])
    stream_source = write_extracts(tmp_path / "streamed", crm_sales=[sale("N2")])
    for should_rebuild in (False, True):
        if should_rebuild:
            rebuild_warehouse(spark, business, store.root)
        assert get_added_orders(store) == []
        append_sales_batches(spark, batch_source, store.root)
        stream_load_sales(spark, stream_source, store.root)
        assert get_added_orders(store) == ["N1", "N2"]
    for job in (append_sales_batches, stream_load_sales):
        with pytest.raises(ValueError, match="would load them twice"):
            job(spark, business, store.root)
    assert store.read(FACT_SALES).count() == len(BASE_EXTRACTS["crm_sales"]) + 2
