"""Reports that join the converted retail datasets.

Ids are not unique in the files, and links can be broken. Every dataset that is looked up is therefore
first reduced to one row per id, so that a join neither loses nor doubles an order item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(rows: DataFrame, key: str, values: dict[str, str]) -> DataFrame:
    """``key`` once, each of ``values`` (column -> new name) with its greatest non-null value."""
    return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{key}"))
            .agg(*[F.max(c).alias(name) for c, name in values.items()]))


def _look_up(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """``rows`` with what ``found`` (from ``one_per_id``) says about ``key``, null if nothing."""
    own = found.columns[0]
    return rows.join(found, F.col(key) == F.col(own), "left").drop(own)


def department_sales(order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame,
                     departments: DataFrame) -> DataFrame:
    """Items, quantity and amount per order month, department and category. An item whose order,
    product, category or department is missing stays, with null in its place.

    Items are added up per month and product before categories and departments are looked up, so only
    the first two joins meet all items.
    """
    dated = _look_up(order_items, "order_item_order_id", one_per_id(orders, "order_id", {"order_date": "order_date"}))
    placed = _look_up(dated, "order_item_product_id",
                      one_per_id(products, "product_id", {"product_categroy_id": "category_id"}))
    months = placed.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "category_id").agg(
        F.count("*").alias("items"), F.sum("order_item_quantity").alias("quantity"), F.sum("order_item_subtotal").alias("amount"))
    named = _look_up(months, "category_id", one_per_id(
        categories, "category_id", {"category_name": "category_name", "category_department_id": "department_id"}))
    named = _look_up(named, "department_id", one_per_id(departments, "department_id", {"department_name": "department_name"}))
    return named.select("order_year", "order_month", "department_id", "department_name", "category_id", "category_name",
                        "items", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                        F.coalesce("amount", F.lit(0.0)).alias("amount"))


def order_documents(orders: DataFrame, customers: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with its customer and its items nested inside. Items are in the order of
    their fields, nulls first. A missing customer or product name is null, and an order without items
    has an empty list. An order's items are gathered in one place, as its document needs them."""
    customer = F.struct("customer_id", "customer_fname", "customer_lname", "customer_city", "customer_state")
    buyers = (customers.where("customer_id is not null").groupBy(F.col("customer_id").cast("string").alias("buyer"))
              .agg(F.min(customer).alias("customer")))
    named = _look_up(order_items.where("order_item_order_id is not null"), "order_item_product_id",
                     one_per_id(products, "product_id", {"product_name": "product_name"}))
    item = F.struct("order_item_id", F.col("order_item_product_id").alias("product_id"), "product_name",
                    F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"))
    baskets = named.groupBy(F.col("order_item_order_id").alias("basket")).agg(F.sort_array(F.collect_list(item)).alias("items"))
    return (orders.where("order_id is not null")
            .join(buyers, F.col("order_customer_id").cast("string") == F.col("buyer"), "left")
            .join(baskets, F.col("order_id") == F.col("basket"), "left")
            .select("order_id", "order_date", "order_status", "customer", F.coalesce("items", F.array()).alias("items")))


def bought_together(order_items: DataFrame) -> DataFrame:
    """Each pair of different products that an order holds: in how many orders both are, and each is,
    and the lift, which is above 1 where they come together more often than by chance."""
    held = (order_items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product"))
            .where("order_id is not null and product is not null").distinct())
    orders = held.groupBy("product").agg(F.count("*").alias("orders"))
    total = held.agg(F.count_distinct("order_id")).first()[0]
    pairs = (held.withColumnRenamed("product", "product_a").join(held.withColumnRenamed("product", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
