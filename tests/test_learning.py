"""Tests that models beat simple baselines on holdout data and keep their invariants on edge-case and tiny inputs."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import permutations
from random import Random

import numpy as np
import pytest

from starmart.learning.anomalies import flag_unusual_sales
from starmart.learning.demand import forecast, forecast_monthly_demand
from starmart.learning.late_shipment import predict_late_shipment
from starmart.learning.missing_costs import estimate_missing_costs
from starmart.learning.recommendations import (
    mine_association_rules,
    recommend,
    recommend_products,
)
from starmart.learning.segments import RFM_MEASURES, fit_centroids, segment_customers
from starmart.session import create_literal_df
from tests.support import (
    collect_multiset,
    run_reference_sql,
    collect_tuples,
    write_extracts,
)


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def test_late_shipment_model_beats_base_rate(spark, sample):
    scored_pdf = to_pandas_df(predict_late_shipment(spark, sample))
    sales_pdf = run_reference_sql(sample, "sales_detail").to_pandas()
    base_rate = (sales_pdf.days_to_ship > sales_pdf.days_to_due)[
        sales_pdf.order_year < 2025
    ].mean()
    assert len(scored_pdf) == (sales_pdf.order_year == 2025).sum()
    assert ((scored_pdf.late_probability - scored_pdf.is_late) ** 2).mean() < 0.75 * (
        (base_rate - scored_pdf.is_late) ** 2
    ).mean()


@pytest.mark.parametrize("year", [2003, 2025])
def test_late_probability_is_valid_even_without_training_data(spark, warehouse, year):
    scored_pdf = to_pandas_df(predict_late_shipment(spark, warehouse, year))
    assert len(scored_pdf) > 0 and scored_pdf.late_probability.between(0, 1).all()


def test_forecast_beats_flat_baseline(spark, sample):
    forecast_pdf = to_pandas_df(forecast_monthly_demand(spark, sample))
    errors = (
        forecast_pdf[["forecast_quantity", "baseline_quantity"]]
        .sub(forecast_pdf.actual_quantity, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_quantity < 0.7 * errors.baseline_quantity


def test_forecast_captures_seasonality_without_leaking_holdout_year(spark):
    seasonal = [
        ("steady", date(year, month, 5), 1000 * month)
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    discontinued = [("gone", date(2005, month, 1), month) for month in range(1, 13)]
    edge_cases = [
        ("returns", date(2024, 12, 1), -24),
        *discontinued,
        ("new", date(2025, 1, 1), 9),
    ]
    sales = [*seasonal, *edge_cases, ("steady", date(2025, 3, 1), 10**9)]
    forecast_pdf = to_pandas_df(
        forecast(
            create_literal_df(
                spark, sales, "category string, order_date date, quantity int"
            ),
            2025,
        )
    )
    by_category = dict(
        list(forecast_pdf.sort_values("order_month").groupby("category"))
    )
    assert {name: len(rows) for name, rows in by_category.items()} == {
        "steady": 12,
        "returns": 12,
        "gone": 12,
    }
    assert by_category["steady"].forecast_quantity.tolist() == pytest.approx(
        [1000 * month for month in range(1, 13)]
    )
    assert by_category["steady"].actual_quantity.tolist() == [0, 0, 10**9] + [0] * 9
    assert set(by_category["returns"].baseline_quantity) == {-2}
    assert set(by_category["returns"].forecast_quantity) == {0}


def test_forecast_uses_full_sales_history(spark):
    def forecast_total(first_year_quantity):
        days = (
            date(year, month, 1) for year in range(2016, 2025) for month in range(1, 13)
        )
        sales = [
            ("a", day, first_year_quantity if day.year == 2016 else 100) for day in days
        ]
        sales_df = create_literal_df(
            spark, sales, "category string, order_date date, quantity int"
        )
        return to_pandas_df(forecast(sales_df, 2025)).forecast_quantity.sum()

    assert forecast_total(100) == pytest.approx(1200)
    assert forecast_total(50) > 1.02 * 1200


def test_cost_estimates_beat_constant_baseline(spark, sample):
    holdout_pdf = to_pandas_df(
        estimate_missing_costs(spark, sample).where("role = 'holdout'")
    )
    log_costs = np.log(holdout_pdf.prd_cost.astype(float))
    assert (np.log(holdout_pdf.estimated_cost) - log_costs).abs().mean() < 0.3 * (
        log_costs - log_costs.median()
    ).abs().mean()


@pytest.mark.parametrize("holdout_year", [2003, 2024])
def test_cost_estimates_are_positive_and_finite_even_without_training_data(
    spark, awkward, holdout_year
):
    estimates_pdf = to_pandas_df(estimate_missing_costs(spark, awkward, holdout_year))
    assert (
        set(estimates_pdf.role) == {"missing", "holdout"}
        and estimates_pdf.prd_id.is_unique
    )
    assert estimates_pdf.estimated_cost.between(0, np.inf, inclusive="neither").all()


def test_holdout_costs_do_not_leak_into_estimates(spark, tmp_path):
    def collect_estimates(holdout_cost):
        costs = [
            ("5.00", "2020-01-01"),
            (None, "2022-01-01"),
            (holdout_cost, "2024-01-01"),
        ]
        rows = [
            (n, "AB-CD-1", "Rope", cost, "R", start, None, start)
            for n, (cost, start) in enumerate(costs)
        ]
        source = write_extracts(tmp_path / holdout_cost, crm_products=rows)
        return collect_multiset(estimate_missing_costs(spark, source).drop("prd_cost"))

    assert collect_estimates("1") == collect_estimates("900")


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, sample):
    customers_pdf = to_pandas_df(segment_customers(spark, sample))
    log_features = np.log1p(
        customers_pdf[list(RFM_MEASURES)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers_pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), customers_pdf.segment - 1]
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and len(customers_pdf)
        == run_reference_sql(sample, "customer_value_scores").num_rows
    )
    assert (
        assigned_distances.sum() < 0.35 * (points.to_numpy() ** 2).sum()
        and (assigned_distances == distances.min(axis=1)).mean() > 0.95
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_centroid_count_matches_distinct_points_up_to_k(spark, distinct_points):
    points = [[[1e-9 * step]] for step in range(distinct_points)]
    skewed_df = create_literal_df(
        spark, points + points[:1] * 500, "point array<double>"
    )
    assert len(fit_centroids(skewed_df, 5, seed=1)) == distinct_points


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, sample
):
    purchased = defaultdict(set)
    holdout_purchases = set()
    for _, customer, product, day, _, _, quantity, *_ in collect_tuples(
        run_reference_sql(sample, "normalized_sales")
    ):
        if customer and product and day and (quantity or 0) > 0:
            if 2003 <= day.year <= 2024:
                purchased[customer].add(product)
            elif day.year == 2025:
                holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in purchased
        for product in [p for p in best_sellers if p not in purchased[customer]][:5]
    }

    recommendations = collect_tuples(recommend_products(spark, sample))
    assert Counter(row[0] for row in recommendations) == Counter(
        customer for customer, _ in baseline
    )
    assert all(
        product not in purchased[customer]
        and hit == ((customer, product) in holdout_purchases)
        for customer, _, product, hit in recommendations
    )
    assert sum(row[3] for row in recommendations) > len(baseline & holdout_purchases)


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark):
    purchase_counts = {"all": 300, "nearly": 298, "most": 200, "one": 1}
    purchases = [
        (None, customer, f"P{n:03}", 1)
        for customer, count in purchase_counts.items()
        for n in range(count)
    ]
    schema = "order_id string, customer_key string, product_key string, quantity int"
    expected = [
        (customer, rank, f"P{n:03}")
        for customer, count in purchase_counts.items()
        for rank, n in enumerate(range(count, 300)[:5], start=1)
    ]
    assert collect_multiset(
        recommend(create_literal_df(spark, purchases, schema), 5)
    ) == Counter(expected)


def make_purchases_df(spark, orders):
    """Build a purchases DataFrame with a distinct customer for each of ``orders``."""
    rows = [
        (order_id, order_id, product, 1)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    return create_literal_df(
        spark, rows, "order_id int, customer_key int, product_key int, quantity int"
    )


def compute_expected_rules(orders) -> dict[tuple[int, int], float]:
    item_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    rules = {
        (a, b): count / item_counts[a] - item_counts[b] / len(orders)
        for (a, b), count in pair_counts.items()
        if count >= 3
    }
    return {
        pair: confidence for pair, confidence in rules.items() if confidence >= 0.05
    }


@pytest.mark.parametrize("products", [9, 150])
def test_association_rules_count_every_pair_in_large_orders(spark, products):
    orders = (
        [range(products)] * 3
        + [[product] for product in range(products)]
        + [[0]] * 100
        + [[-1]] * 200
    )
    rules = collect_tuples(
        mine_association_rules(make_purchases_df(spark, orders)).select(
            "product_key", "suggested", "confidence"
        )
    )
    # Product 0 is mostly bought alone, so it appears as a consequent but never as an antecedent.
    assert len(rules) == (products - 1) ** 2
    assert {(a, b): confidence for a, b, confidence in rules} == compute_expected_rules(
        orders
    )


def test_recommendations_have_top_scores_for_bundled_products(spark, either_join):
    rng = Random(1)
    bundles = [range(10 * bundle, 10 * bundle + 1 + bundle % 4) for bundle in range(20)]
    orders = [
        [
            product
            for bundle in rng.sample(bundles, rng.randint(1, 9))
            for product in bundle
        ]
        for _ in range(60)
    ]
    purchased = dict(enumerate(orders)) | {100: [31], 101: [32, 33, 70]}
    purchases_df = make_purchases_df(spark, orders)
    null_order_rows = [
        (None, customer, product, 1)
        for customer in (100, 101)
        for product in purchased[customer]
    ]
    purchases_df = purchases_df.union(
        create_literal_df(spark, null_order_rows, purchases_df.schema.toDDL())
    )
    rules = compute_expected_rules(orders)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )

    def score(customer, candidate):
        return buyer_counts[candidate] / len(purchased) + sum(
            rules.get((product, candidate), 0) for product in purchased[customer]
        )

    recommendations = sorted(collect_tuples(recommend(purchases_df, 5)))
    for customer, products in purchased.items():
        top_scores = sorted(
            (
                score(customer, candidate)
                for candidate in buyer_counts
                if candidate not in products
            ),
            reverse=True,
        )[:5]
        assert [
            score(customer, candidate)
            for customer_key, _, candidate in recommendations
            if customer_key == customer
        ] == pytest.approx(top_scores)


def test_rule_count_scales_linearly_for_large_identical_orders(spark):
    for num_products in (600, 2400):
        large_orders_df = spark.range(3 * num_products).selectExpr(
            "id % 3 AS order_id", "id div 3 AS product_key", "1 AS quantity"
        )
        other_orders_df = spark.range(3, 100).selectExpr("id", "-id", "1")
        assert (
            num_products
            <= mine_association_rules(large_orders_df.union(other_orders_df)).count()
            <= 10 * num_products
        )


def test_holdout_purchases_do_not_leak_into_recommendations(spark, tmp_path):
    def make_sale(order_number, customer, product, day):
        return (
            f"{day}-{order_number}",
            customer,
            product,
            day,
            day,
            day,
            1,
            "1.00",
            "1.00",
            day,
        )

    def collect_recommendations(name, sales):
        return collect_multiset(
            recommend_products(
                spark, write_extracts(tmp_path / name, crm_sales=sales)
            ).drop("bought_later")
        )

    training_sales = [
        make_sale(n // 2, f"C{n % 7}", f"P{n * n % 23}", "2024-12-31")
        for n in range(30)
    ]
    holdout_sales = [
        make_sale(n, f"C{n}", product, "2025-01-01")
        for n in range(20)
        for product in ("P0", "P6", "NEW")
    ]
    assert (
        collect_recommendations("history", training_sales)
        == collect_recommendations("with later", training_sales + holdout_sales)
        != Counter()
    )


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    def make_sale(order_id, quantity=1, price=20, amount=None, ship_date="2024-01-05"):
        amount_and_price = Decimal(
            price * quantity if amount is None else amount
        ), Decimal(price)
        return (
            order_id,
            "C",
            "AB-CD-1",
            "2024-01-01",
            ship_date,
            "2024-01-09",
            quantity,
            *amount_and_price,
            "2024-01-10",
        )

    normal_sales = [
        make_sale(f"N{n}", 1 + n % 3, 19 + n % 4, ship_date=f"2024-01-0{3 + n % 5}")
        for n in range(600)
    ]
    anomalous_sales = [
        make_sale("PRICE", price=2000, amount=20),
        make_sale("QUANTITY", quantity=900),
        make_sale("MARGIN", amount=0),
        make_sale("LEAD_TIME", ship_date="2023-01-05"),
    ]
    source = write_extracts(
        tmp_path,
        crm_sales=normal_sales + anomalous_sales,
        crm_customers=[(1, "C", "Ana", "Vale", "F", "S", None, "2020-01-01")],
        crm_products=[
            (1, "AB-CD-1", "Rope", "9.00", "R", "2020-01-01", None, "2020-01-01")
        ],
        erp_categories=[("AB_CD", "Gear", "Ropes", "No")],
    )
    flagged_df = flag_unusual_sales(spark, source).select("order_id", "main_reason")
    assert collect_multiset(flagged_df) == Counter(
        (row[0], row[0].lower()) for row in anomalous_sales
    )


def test_anomaly_scores_are_finite_for_all_edge_case_rows(spark, awkward, warehouse):
    scores = to_pandas_df(
        flag_unusual_sales(spark, warehouse, min_score=0)
    ).anomaly_score
    assert (
        len(scores) == run_reference_sql(awkward, "sales_detail").num_rows
        and np.isfinite(scores).all()
    )
