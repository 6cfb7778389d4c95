"""Recommend products a customer hasn't purchased, ranked by association rules and popularity.

A product's score is the share of all customers who bought it, plus the confidence of every rule
"orders containing A tend to contain B" that links the customer's purchases to it. If no rule applies,
only popularity counts, so the top scores are always among the rule consequents and the most popular
unpurchased products. This avoids a cross join of customers with the full catalogue.

Every co-purchase counts, regardless of order size. Products that are always ordered together share
the same rules, which are mined once per bundle, so very large identical orders take linear work.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.analytics.baskets import get_order_items, find_frequent_pairs
from starmart.functions.dates import CALENDAR, DateRange
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.ordering import number_rows
from starmart.operators.pairs import find_item_bundles
from starmart.session import run_concurrently
from starmart.sources.extracts import read_sales_lines
from starmart.storage.buckets import (
    get_bucket_count,
    materialize_bucketed,
    compute_bucket_count,
    materialize_distinct,
)
from starmart.storage.scratch import ZSTD_OPTIONS, materialize

# Rules below these support and confidence thresholds are treated as noise.
MIN_RULE_ORDERS = 3
MIN_CONFIDENCE = 0.05

NUM_BEST_SELLERS = 100
RANKS_PER_TASK = 10_000
# Task memory used by one (customer, candidate) row during aggregation and ranking.
CANDIDATE_BYTES = 160


def recommend_products(
    spark: SparkSession, source: str, year: int = 2025, suggestions: int = 5
) -> DataFrame:
    """Recommend new products to customers with purchases before ``year``, and flag those bought during it."""
    purchases_df = (
        read_sales_lines(spark, source)
        .filter("quantity > 0")
        .dropna(subset=["customer_key", "product_key"])
    )
    history_df = purchases_df.filter(
        DateRange(CALENDAR.first, date(year - 1, 12, 31)).holds("order_date")
    )
    holdout_df = purchases_df.filter(
        DateRange(date(year, 1, 1), date(year, 12, 31)).holds("order_date")
    )
    labels_df = holdout_df.selectExpr(
        "customer_key", "product_key", "true AS bought"
    ).distinct()
    return (
        recommend(history_df, suggestions)
        .join(labels_df, ["customer_key", "product_key"], "left")
        .select(
            "customer_key",
            "position",
            "product_key",
            F.isnotnull("bought").alias("bought_later"),
        )
    )


def recommend(purchases_df: DataFrame, suggestions: int) -> DataFrame:
    """Return up to ``suggestions`` top-scoring unpurchased products per customer, ranked by ``position``."""
    (owned_df, popularity_df), rules_df = run_concurrently(
        purchases_df.sparkSession,
        lambda: _compute_ownership_and_popularity(purchases_df),
        lambda: mine_association_rules(purchases_df),
    )
    spark = purchases_df.sparkSession
    # Candidates outnumber purchases, so they identify products by rank and are shuffled only once, by customer.
    consequents_df = popularity_df.selectExpr(
        "product_key AS suggested", "rank", "share"
    )
    rules_df = materialize(lookup_join(rules_df, consequents_df, "suggested", "inner"))
    num_buckets = compute_bucket_count(
        spark,
        _estimate_candidate_count(rules_df, popularity_df, suggestions),
        CANDIDATE_BYTES,
    )
    candidates_df = union_all(
        [
            _apply_rules(owned_df, rules_df, popularity_df, num_buckets),
            _get_popular_candidates(owned_df, popularity_df, suggestions),
        ]
    )
    partitioned_df = (
        materialize_bucketed(candidates_df, ["customer_key"], num_buckets)
        if num_buckets
        else candidates_df.repartition("customer_key")
    )
    score = F.coalesce(F.sum("confidence"), F.lit(0.0)) + F.max("share")
    scored_df = partitioned_df.groupBy("customer_key", "rank").agg(
        score.alias("score"), F.count("owned").alias("owned")
    )
    position = F.row_number().over(
        Window.partitionBy("customer_key").orderBy(F.desc("score"), "rank")
    )
    ranked_df = scored_df.filter("owned = 0").select(
        "customer_key", position.alias("position"), "rank"
    )
    top_k_df = materialize(
        ranked_df.filter(F.col("position") <= suggestions), **ZSTD_OPTIONS
    )
    recommendations_df = lookup_join(
        top_k_df,
        popularity_df.select("rank", "product_key"),
        "rank",
        "inner",
        buckets=get_bucket_count(top_k_df),
    )
    return recommendations_df.select("customer_key", "position", "product_key")


def mine_association_rules(purchases_df: DataFrame) -> DataFrame:
    """Mine pairwise rules, where ``confidence`` is P(``suggested`` | product) minus P(``suggested``) over orders.

    A bundle's rules are keyed by its smallest ``product_key`` and apply to all of its products. Rules flagged
    ``in_bundle`` list those products. They are the bundle's strongest rules, so they exist whenever it has any.
    """
    items_df = get_order_items(purchases_df)
    item_bundles_df = materialize(find_item_bundles(items_df))
    is_frequent = F.col("baskets") >= MIN_RULE_ORDERS
    frequent_items_df = item_bundles_df.filter(is_frequent)
    excluded_items_df = materialize(
        item_bundles_df.filter(
            ~is_frequent | (F.col("item") != F.col("bundle"))
        ).select("item")
    )
    representatives_df = materialize(
        lookup_join(
            items_df,
            excluded_items_df,
            "item",
            "anti",
            buckets=get_bucket_count(items_df),
        ),
        **ZSTD_OPTIONS,
    )
    pairs_df, _ = find_frequent_pairs(representatives_df, MIN_RULE_ORDERS)
    inter_bundle_df = pairs_df.selectExpr("""stack(2,
            product_a, product_b, pair_orders / orders_a, orders_b,
            product_b, product_a, pair_orders / orders_b, orders_a
        ) AS (product_key, bundle, share, baskets)""")
    intra_bundle_df = frequent_items_df.filter("item != bundle").selectExpr(
        "bundle AS product_key", "bundle", "1D AS share", "baskets"
    )
    base_rate = F.col("baskets") / items_df.agg(F.count_distinct("basket")).scalar()
    bundle_rules_df = inter_bundle_df.unionByName(
        intra_bundle_df.distinct()
    ).withColumn("confidence", F.col("share") - base_rate)
    rules_df = lookup_join(
        bundle_rules_df.filter(F.col("confidence") >= MIN_CONFIDENCE),
        frequent_items_df.drop("baskets"),
        "bundle",
        "inner",
    )
    return materialize(
        rules_df.selectExpr(
            "product_key",
            "item AS suggested",
            "confidence",
            "product_key = bundle AS in_bundle",
        )
    )


def _estimate_candidate_count(
    rules_df: DataFrame, popularity_df: DataFrame, suggestions: int
) -> int:
    """Estimate the candidate row count: owned products, their rule matches, and best sellers for every customer."""
    num_purchases, num_customers = popularity_df.agg(
        F.sum("buyers"), F.max(F.col("buyers") / F.col("share"))
    ).first()
    num_rule_matches = (
        lookup_join(
            rules_df.select("product_key"), popularity_df, "product_key", "inner"
        )
        .agg(F.sum("buyers"))
        .first()[0]
    )
    return (
        (num_purchases or 0)
        + (num_rule_matches or 0)
        + round(num_customers or 0) * suggestions
    )


def _apply_rules(
    owned_df: DataFrame, rules_df: DataFrame, popularity_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Return each customer's ``owned`` products and the matching rules' consequents and ``confidence``, keyed by ``rank``.

    A bundle's confidence is multiplied by the number of its products that the customer owns.
    """
    bundle_members_df = materialize(
        rules_df.filter("in_bundle").selectExpr(
            "suggested AS product_key", "product_key AS bundle"
        )
    )
    rules_df = rules_df.drop("suggested", "in_bundle")
    bundle_counts_df = materialize(
        lookup_join(owned_df, bundle_members_df, "product_key", "inner")
        .groupBy("customer_key", F.col("bundle").alias("product_key"))
        .count()
    )
    bundle_candidates_df = lookup_join(
        bundle_counts_df, rules_df, "product_key", "inner"
    ).withColumn("confidence", F.expr("count * confidence"))
    owned_flags_df = popularity_df.selectExpr("product_key", "rank", "true AS owned")
    candidate_lookup_df = materialize(
        union_all(
            [
                owned_flags_df,
                lookup_join(rules_df, bundle_members_df, "product_key", "anti"),
            ]
        ),
        **ZSTD_OPTIONS,
    )
    product_candidates_df = lookup_join(
        owned_df, candidate_lookup_df, "product_key", "inner", buckets=num_buckets
    )
    return union_all([product_candidates_df, bundle_candidates_df]).drop(
        "product_key", "count"
    )


def _compute_ownership_and_popularity(
    purchases_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (customer, product) pairs, and each product's ``buyers``, customer ``share`` and ``rank``."""
    owned_df = materialize_distinct(purchases_df.select("customer_key", "product_key"))
    ranked_df = number_rows(
        materialize(owned_df.groupBy("product_key").count()),
        [F.desc("count"), "product_key"],
        "rank",
    )
    share = F.col("count") / owned_df.agg(F.count_distinct("customer_key")).scalar()
    popularity_df = ranked_df.select(
        "product_key", "rank", F.col("count").alias("buyers"), share.alias("share")
    )
    return owned_df, materialize(popularity_df)


def _get_popular_candidates(
    owned_df: DataFrame, popularity_df: DataFrame, suggestions: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``suggestions`` unpurchased ones.

    The list length is ``suggestions`` plus the number of best sellers the customer owns. For the rare customer
    who owns nearly every best seller, all owned products are counted instead. Long lists are split across tasks.
    """
    best_sellers_df = popularity_df.filter(F.col("rank") <= NUM_BEST_SELLERS)
    best_seller_depth = F.count("rank") + suggestions
    depth = F.when(best_seller_depth <= NUM_BEST_SELLERS, best_seller_depth).otherwise(
        F.count("*") + suggestions
    )
    ranks_df = (
        owned_df.join(F.broadcast(best_sellers_df), "product_key", "left")
        .groupBy("customer_key")
        .agg(depth.alias("depth"))
        .selectExpr("*", f"explode(sequence(1, depth, {RANKS_PER_TASK})) AS first")
        .repartition("customer_key", "first")
        .selectExpr(
            "customer_key",
            f"explode(sequence(first, least(depth, first + {RANKS_PER_TASK - 1}))) AS rank",
        )
    )
    return lookup_join(
        materialize(ranks_df, **ZSTD_OPTIONS),
        popularity_df.select("rank", "share"),
        "rank",
        "inner",
    )
