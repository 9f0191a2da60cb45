"""Retail reports over a folder of tables (``sales_records``, ``lineitem``).

Each function takes a session and the folder holding the input tables as
Parquet, and returns the report as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import retail
from ledgerline.plans.standins import sales_from_lineitem


def sales_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/sales_records.parquet")


def lineitem_sales_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_from_lineitem(spark.read.parquet(f"{tables_dir.rstrip('/')}/lineitem.parquet"))


def daily_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.daily_product_sales(sales_of(spark, tables_dir))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.sales_trend(sales_of(spark, tables_dir))


def store_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.sales_trend(sales_of(spark, tables_dir), by=["Store_ID"])


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return retail.top_products(sales_of(spark, tables_dir), k)


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_sales(sales_of(spark, tables_dir))


def weekly_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.weekly_store_sales(sales_of(spark, tables_dir))


def sales_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with their first failing rule; rejects and counts per reason also go to tables."""
    return retail.quarantine_sales(sales_of(spark, tables_dir), f"sales_quarantine_{uuid.uuid4().hex[:12]}")


def monthly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.monthly_top_products(sales_of(spark, tables_dir))


def product_share_of_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.product_share_of_store(sales_of(spark, tables_dir))


def revenue_pareto_products(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    return retail.revenue_pareto_products(sales_of(spark, tables_dir), threshold)


def price_stats_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.price_stats_per_product(sales_of(spark, tables_dir))


def cumulative_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.cumulative_store_sales(sales_of(spark, tables_dir))


def store_sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_sales_gaps(sales_of(spark, tables_dir))


def store_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_weekday_profile(sales_of(spark, tables_dir))


def product_first_last_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.product_first_last_sale(sales_of(spark, tables_dir))


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.approx_quantity_quantiles(sales_of(spark, tables_dir))


def approx_distinct_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.approx_distinct_products_per_store(sales_of(spark, tables_dir))


def store_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_revenue_rank(sales_of(spark, tables_dir))


def daily_sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_product_sales registered as the session view daily_sales, then read back."""
    retail.register_view(retail.store_sales(sales_of(spark, tables_dir)), "daily_sales")
    retail.register_view(retail.daily_product_sales(sales_of(spark, tables_dir)), "daily_sales")
    return spark.sql("SELECT * FROM daily_sales")


def store_products_sql(spark: SparkSession, tables_dir: str, store: str = "001") -> DataFrame:
    """Parameterised SQL over the sales view: units and records per product of one store."""
    return retail.query(spark, retail.STORE_PRODUCT_SQL, {"sales": sales_of(spark, tables_dir)}, {"store": store})


def publish_retail_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the three retail reports as catalog tables; return store_sales read back."""
    return retail.publish_reports(sales_of(spark, tables_dir))["store_sales"]


def lineitem_daily_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.daily_product_sales(lineitem_sales_of(spark, tables_dir))


def lineitem_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.sales_trend(lineitem_sales_of(spark, tables_dir))


def lineitem_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return retail.top_products(lineitem_sales_of(spark, tables_dir), k)


def lineitem_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_sales(lineitem_sales_of(spark, tables_dir))


def daily_store_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily units for 2024-03-25..31 forecast from the weeks before."""
    from ledgerline.plans.forecast import daily_store_forecast as forecast

    return forecast(sales_of(spark, tables_dir))
