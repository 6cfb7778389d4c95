"""Test load jobs against reference SQL on edge-case extracts, including failure handling and idempotency."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from starmart.loads import appends, histories, summaries, tables
from starmart.loads.quarantine import (
    MALFORMED_LINES,
    REJECTED_CATEGORIES,
    REJECTED_COSTS,
    REJECTED_CUSTOMERS,
    REJECTED_LOCATIONS,
    REJECTED_PRODUCTS,
    REJECTED_SALES,
)
from starmart.loads.rebuild import (
    rebuild_from_files,
    rebuild_warehouse,
    resume_rebuild,
    summarize_tables,
)
from starmart.loads.tables import Load
from starmart.model import FACT_SALES
from starmart.operators.constraints import ConstraintViolation, get_rejected_rows
from starmart.plans.marts import StoredMart
from starmart.reports.standard import sales_detail
from starmart.session import create_literal_df
from starmart.sources.feeds import FEED_EXTRACTS, LAYOUTS
from starmart.storage.store import Store
from tests.support import (
    assert_df_equal,
    collect_multiset,
    run_reference_sql,
    collect_tuples,
    write_extracts,
)
from tests.tiny import TINY_EXTRACTS

KEYS = ("customer_key", "product_key", "country")


def assert_fully_loaded(store, source):
    """Assert that the sales fact and quarantine tables match a single full load of ``source``."""
    assert_df_equal(
        StoredMart(store).sales(*FACT_SALES.columns, *KEYS),
        run_reference_sql(source, "load_fact_sales"),
    )
    assert_df_equal(
        store.read(REJECTED_SALES).drop("file_name"),
        run_reference_sql(source, "quarantine_sales"),
    )


def get_reject_reasons(store, quarantine_table):
    return {
        reason
        for (reasons,) in collect_tuples(store.read(quarantine_table).select("reasons"))
        for reason in reasons.split(",")
    }


@pytest.mark.parametrize(
    "job",
    [
        tables.load_dim_category,
        tables.load_dim_customer,
        tables.load_dim_location,
        tables.load_dim_product,
        tables.load_fact_product_price,
        tables.quarantine_sales,
        histories.conform_source_periods,
        histories.monthly_cost_snapshot,
    ],
)
def test_job_matches_reference_sql(spark, awkward, job):
    assert_df_equal(job(spark, awkward), run_reference_sql(awkward, job.__name__))


def test_fact_sales_matches_reference_sql_without_broadcast(
    spark, awkward, no_broadcast, many_partitions
):
    assert_df_equal(
        tables.load_fact_sales(spark, awkward),
        run_reference_sql(awkward, "load_fact_sales"),
    )


def test_rebuild_loads_each_sales_line_exactly_once(spark, awkward, warehouse):
    store = Store(spark, warehouse)
    assert_df_equal(
        summarize_tables(store), run_reference_sql(awkward, "rebuild_warehouse")
    )
    assert_fully_loaded(store, awkward)


def test_rejected_master_data_is_quarantined_with_reasons(spark, warehouse):
    store = Store(spark, warehouse)
    assert sorted(
        collect_tuples(
            store.read(REJECTED_CATEGORIES).select("category_code", "reasons")
        )
    ) == [
        ("NV_TB", "subcategory_missing"),
        ("WN_HU", "maintenance_flag_too_long"),
        ("zz_na", "category_missing,maintenance_flag_missing"),
    ]
    assert get_reject_reasons(store, REJECTED_CUSTOMERS) >= {
        "customer_key_missing",
        "first_name_too_long",
    }
    assert get_reject_reasons(store, REJECTED_LOCATIONS) == {
        "country_too_long",
        "region_too_long",
    }
    assert get_reject_reasons(store, REJECTED_PRODUCTS) >= {
        "product_key_missing",
        "product_key_too_long",
        "category_unknown",
    }
    assert get_reject_reasons(store, REJECTED_COSTS) == {
        "product_key_missing",
        "product_unknown",
        "start_date_invalid",
    }


def test_rebuild_overwrites_all_existing_data(spark, empty, warehouse, root):
    shutil.copytree(warehouse, root)
    assert_df_equal(
        rebuild_warehouse(spark, empty, root, resume=True),
        run_reference_sql(empty, "rebuild_warehouse"),
    )
    assert Store(spark, root).read(REJECTED_SALES).isEmpty()


def test_strict_rebuild_publishes_nothing_for_invalid_extracts(spark, awkward, root):
    with pytest.raises(ConstraintViolation):
        rebuild_warehouse(spark, awkward, root, on_violation="fail")
    assert not Store(spark, root).manifest().tables


def test_referenced_dimension_cannot_be_rekeyed(spark, awkward, warehouse):
    with pytest.raises(ValueError, match="fact_sales"):
        tables.load_dim_customer(spark, awkward, warehouse)


def test_rebuild_from_csv_matches_rebuild_from_typed_extracts(
    spark, tiny, tmp_path, root
):
    typed_extracts = {
        name: TINY_EXTRACTS[name][:1]
        for name in ("crm_products", "crm_customers", "crm_sales")
    }
    csv_extracts = TINY_EXTRACTS | {
        name: TINY_EXTRACTS[name][1:] for name in ("crm_products", "crm_customers")
    }
    csv_extracts["erp_categories"] = TINY_EXTRACTS["erp_categories"] * 2
    source = write_extracts(
        tmp_path / "typed",
        **typed_extracts,
        erp_categories=[("AB_CD", "Older name", "Ropes", "No")]
    )
    for feed, extract in FEED_EXTRACTS.items():
        rows = (row[: len(LAYOUTS[feed])] for row in csv_extracts.get(extract, []))
        lines = [
            "header",
            *(",".join(str(value or "") for value in row) for row in rows),
            "a made-up broken line",
        ]
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "delivery.csv").write_text("\r\n".join(lines))

    with pytest.raises(ConstraintViolation):
        rebuild_from_files(spark, source, root, str(tmp_path), on_violation="fail")
    assert not Store(spark, root).manifest().tables
    assert_df_equal(
        rebuild_from_files(spark, source, root, str(tmp_path)),
        run_reference_sql(tiny, "rebuild_warehouse"),
    )
    assert_df_equal(sales_detail(spark, root), run_reference_sql(tiny, "sales_detail"))
    assert Store(spark, root).read(MALFORMED_LINES).count() == len(FEED_EXTRACTS)
    assert len(list(Path(root, "_published").glob("*.json"))) == 1


@pytest.mark.parametrize("job", [histories.merge_cost_history])
def test_merge_matches_reference_sql_and_is_idempotent(spark, awkward, root, job):
    merged_df = job(spark, awkward, root)
    assert_df_equal(merged_df, run_reference_sql(awkward, job.__name__))
    assert {action for (action,) in collect_tuples(merged_df.select("action"))} == {
        "inserted",
        "updated",
        "kept",
    }
    store = Store(spark, root)
    quarantine_tables = (REJECTED_CUSTOMERS, REJECTED_PRODUCTS)
    quarantined_rows = [
        collect_multiset(store.read_or_empty(table)) for table in quarantine_tables
    ]

    rerun_df = job(spark, awkward, root)
    assert set(collect_tuples(rerun_df.select("action"))) == {("kept",)}
    assert collect_multiset(rerun_df.drop("action", "previous_id")) == collect_multiset(
        merged_df.drop("action", "previous_id")
    )
    assert [
        collect_multiset(store.read_or_empty(table)) for table in quarantine_tables
    ] == quarantined_rows


def test_validate_periods_rejects_overlap_and_missing_current_period(spark):
    periods = [
        ("a", date(2024, 1, 1), date(2024, 2, 1), False),
        ("a", date(2024, 2, 1), None, False),
    ]
    history_df = create_literal_df(
        spark,
        periods,
        "product_key string, start_date date, end_date date, is_current boolean",
    )
    reasons_df = get_rejected_rows(histories.validate_periods(history_df)).select(
        "reasons"
    )
    assert sorted(collect_tuples(reasons_df)) == [
        ("gap_or_overlap",),
        ("wrong_current_flag",),
    ]


@pytest.mark.parametrize("job", [appends.insert_sales_strict])
def test_insert_is_idempotent(spark, awkward, root, job):
    for _ in range(2):
        assert_df_equal(
            job(spark, awkward, root), run_reference_sql(awkward, job.__name__)
        )


def test_rejected_delivery_reports_violations_and_loads_after_correction(
    spark, tiny, tmp_path, root
):
    invalid_row = (
        "1",
        " ",
        "AB-CD-1",
        "1999-01-01",
        *TINY_EXTRACTS["crm_sales"][0][4:],
    )
    appends.insert_sales_strict(
        spark,
        write_extracts(tmp_path, crm_sales=[*TINY_EXTRACTS["crm_sales"], invalid_row]),
        root,
    )
    rejected_df = (
        Store(spark, root).read(appends.DELIVERY_STATUSES).filter("status = 'refused'")
    )
    assert collect_tuples(rejected_df) == [
        (
            date(2024, 1, 10),
            2,
            1,
            "refused",
            "customer_key_missing,order_date_outside_calendar",
        )
    ]
    assert_df_equal(
        appends.insert_sales_strict(spark, tiny, root),
        run_reference_sql(tiny, "insert_sales_strict"),
    )


def test_summary_refreshes_only_changed_months(spark, awkward, warehouse, root):
    summary_df = summaries.refresh_sales_summary(
        spark, awkward, shutil.copytree(warehouse, root)
    )
    assert_df_equal(summary_df, run_reference_sql(awkward, "refresh_sales_summary"))
    store = Store(spark, root)
    assert summaries.summarize_changed_months(store) == []

    march_df = store.read(FACT_SALES).filter("order_date_id div 100 = 202403")
    store.append(FACT_SALES, march_df)
    with store.transaction() as transaction:
        transaction.replace_partitions(FACT_SALES, [202401], march_df.limit(0))
    assert summaries.summarize_changed_months(store) == [202401, 202403]
    totals_df = store.read(summaries.SALES_SUMMARY).selectExpr(
        "sum(line_count)", "sum(sales_amount)"
    )
    assert collect_tuples(totals_df) == collect_tuples(
        store.read(FACT_SALES).selectExpr("count(*)", "sum(sales_amount)")
    )


def test_deliveries_are_deduplicated_by_name_not_by_date(spark, tiny, root):
    for delivery, expected_count in [("first", 4), ("second", 8), ("first", 8)]:
        appends.append_sales_batches(spark, tiny, root, starts=[], delivery=delivery)
        assert Store(spark, root).read(FACT_SALES).count() == expected_count
