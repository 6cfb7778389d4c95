"""Market basket analysis. A basket is the set of products with a positive quantity in one order."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import category_code
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import frequent_pairs
from starmart.session import run_concurrently, create_literal_df
from starmart.sources.extracts import read_sales_lines
from starmart.storage.buckets import materialize_distinct
from starmart.storage.scratch import materialize


def products_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their support and lift."""
    items = get_order_items(read_sales_lines(spark, source))
    pairs, _ = find_frequent_pairs(items, min_orders)
    num_orders = items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("pair_orders").cast("double")
        * num_orders
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pairs.withColumn("lift", lift)


def product_families(
    spark: SparkSession, source: str, min_orders: int = 3, min_percent: int = 10
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` orders and in at least
    ``min_percent`` percent of each product's orders. A product with no edges forms its own family.
    """
    pairs, item_counts = find_frequent_pairs(
        get_order_items(read_sales_lines(spark, source)), min_orders, min_percent
    )
    meets_threshold = (
        F.col("pair_orders") * 100 >= F.greatest("orders_a", "orders_b") * min_percent
    )
    edges = materialize(pairs.filter(meets_threshold).select("product_a", "product_b"))
    degrees = (
        edges.select(F.explode(F.array(*edges.columns)).alias("item"))
        .groupBy("item")
        .count()
    )
    families = connected_components(edges).withColumnRenamed("node", "item")
    return (
        item_counts.select("item")
        .join(families, "item", "left")
        .join(degrees, "item", "left")
        .selectExpr(
            "item AS product_key",
            "coalesce(component, item) AS family_key",
            "coalesce(size, 1) AS family_size",
            "coalesce(count, 0) AS link_count",
        )
    )


def frequent_baskets(
    spark: SparkSession, source: str, min_orders: int = 10, min_support: float = 0.002
) -> DataFrame:
    """Find the frequent itemsets of category codes that meet both ``min_orders`` and ``min_support``.

    Infrequent codes are pruned first, which keeps baskets small even for very large orders. FP-growth
    then mines the baskets without enumerating their subsets.
    """
    items = get_order_items(
        read_sales_lines(spark, source).withColumn(
            "product_key", category_code("product_key")
        )
    )
    num_orders = items.select("basket").distinct().count()
    min_count = max(min_orders, ceil(num_orders * Fraction(str(min_support))), 1)
    frequent_items = materialize(
        items.groupBy("item").count().filter(F.col("count") >= min_count).select("item")
    )
    filtered_items = lookup_join(items, frequent_items, "item", "semi")
    baskets = materialize(
        filtered_items.groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .select("items")
    )

    if (num_baskets := baskets.count()) >= min_count:
        # FPGrowth takes a fraction and rounds the count up, so subtracting 0.5 yields exactly min_count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
            .fit(baskets)
            .freqItemsets
        )
    else:
        itemsets = create_literal_df(spark, [], "items array<string>, freq bigint")
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("codes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        F.try_divide("freq", F.lit(num_orders)).alias("support"),
    )


def get_order_items(lines: DataFrame) -> DataFrame:
    """Materialize the distinct (order, product) pairs in normalized ``lines`` as ``basket`` and ``item``."""
    order_items = lines.filter("quantity > 0").selectExpr(
        "order_id AS basket", "product_key AS item"
    )
    return materialize_distinct(order_items.dropna())


def find_frequent_pairs(
    items: DataFrame, min_orders: int, min_percent: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs with each product's order count, and the order count of every ``item``."""
    pairs, item_counts = run_concurrently(
        items.sparkSession,
        lambda: materialize(frequent_pairs(items, min_orders, min_percent=min_percent)),
        lambda: materialize(items.groupBy("item").count()),
    )
    enriched = pairs
    for side in "ab":
        enriched = lookup_join(
            enriched,
            item_counts.toDF(side, f"orders_{side}"),
            side,
            "inner",
            keys_from=pairs,
        )
    result = enriched.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together AS pair_orders",
        "orders_a",
        "orders_b",
    )
    return result, item_counts
