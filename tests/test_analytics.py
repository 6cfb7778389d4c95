"""Tests for analytics jobs against reference SQL, and for approximate aggregates against exact counts."""

import pytest

from starmart.analytics import baskets, customers, logistics, margins, products, sales
from starmart.analytics.sketches import approx_distinct_orders, approx_heavy_keys
from starmart.plain_sql import build_statement
from tests.support import (
    assert_df_equal,
    discover_jobs,
    run_sql,
    run_reference_sql,
    collect_tuples,
)

EXACT_JOBS = discover_jobs(sales, margins, logistics, customers, products, baskets)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, awkward, empty, job):
    expected = run_reference_sql(awkward, job.__name__)
    assert expected.num_rows > 0
    assert_df_equal(job(spark, awkward), expected)
    assert_df_equal(job(spark, empty), run_reference_sql(empty, job.__name__))


@pytest.mark.parametrize(
    "job", [baskets.product_families, customers.duplicate_customer_groups]
)
def test_connected_components_match_reference_sql_without_broadcast(
    spark, sample, no_broadcast, job
):
    assert_df_equal(job(spark, sample), run_reference_sql(sample, job.__name__))


def test_margin_bridge_effects_sum_to_margin_change(spark, sample):
    bridge_df = margins.margin_bridge(spark, sample)
    assert_df_equal(bridge_df, run_reference_sql(sample, "margin_bridge"))
    for _, _, prior_margin, *effects, margin in collect_tuples(bridge_df):
        assert sum(map(float, effects)) == pytest.approx(
            float(margin - prior_margin), abs=0.005
        )


def test_approx_distinct_counts_are_within_five_percent(spark, awkward, sample, empty):
    exact_counts_sql = f"""
        SELECT coalesce(month, year, 'all'), count(*), count(DISTINCT order_id), count(DISTINCT customer_key)
        FROM (
            SELECT *, strftime(order_date, '%Y') AS year, strftime(order_date, '%Y-%m') AS month
            FROM ({build_statement("normalized_sales")})
            WHERE order_date BETWEEN '2003-01-01' AND '2025-12-31'
        )
        GROUP BY ROLLUP (year, month) HAVING count(*) > 0 ORDER BY 1
    """
    for source in (awkward, sample, empty):
        expected = [
            (
                period,
                line_count,
                *(pytest.approx(count, rel=0.05, abs=3) for count in distinct_counts),
            )
            for period, line_count, *distinct_counts in collect_tuples(
                run_sql(source, exact_counts_sql)
            )
        ]
        assert sorted(collect_tuples(approx_distinct_orders(spark, source))) == expected


def test_reports_all_heavy_hitters_and_no_infrequent_keys(
    spark, awkward, sample, empty
):
    exact_counts_sql = f"""
        SELECT key_type, key, count(*), sum(count(*)) OVER (PARTITION BY key_type)::BIGINT
        FROM (
            SELECT unnest(['customer', 'product']) AS key_type, unnest([customer_key, product_key]) AS key
            FROM ({build_statement("normalized_sales")})
        )
        WHERE key IS NOT NULL GROUP BY key_type, key
    """
    for source in (awkward, sample, empty):
        heavy_hitters = {
            row[:2]: row[2:] for row in collect_tuples(approx_heavy_keys(spark, source))
        }
        for key_type, key, line_count, total in collect_tuples(
            run_sql(source, exact_counts_sql)
        ):
            if (key_type, key) in heavy_hitters:
                assert line_count >= 0.004 * total
                assert heavy_hitters.pop((key_type, key)) == (
                    pytest.approx(line_count, abs=0.001 * total),
                    total,
                )
            else:
                assert line_count < 0.005 * total
        assert not heavy_hitters
