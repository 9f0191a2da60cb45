"""Retail sales analyses over JSON Lines sales records.

Records carry ``Date`` (yyyy-MM-dd text), ``Price`` (unit price, double),
``Product_ID``, ``Quantity`` (bigint) and ``Store_ID``. IDs are compared as
exact text: '001', '1' and ' 001' are three stores. ``units`` is the sum of
non-null quantities (returns included) and ``revenue`` the exact decimal sum of
quantity times price, with the price read as a two-decimal amount.

Every report aggregates first (two-phase hash aggregation: partial sums on
the map side, so a store holding a large share of the rows costs one row per
map partition in the shuffle) and only then applies windows, which therefore
see one row per store, product or day rather than one per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.tables import save_table

MONEY = "decimal(38,2)"
PRICE = "decimal(12,2)"

SALES_COLUMNS = ["Date", "Price", "Product_ID", "Quantity", "Store_ID"]

# Product codes: one capital letter then digits; store codes: three digits.
PRODUCT_CODE = r"^[A-Z][0-9]+$"
STORE_CODE = r"^[0-9]{3}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def sale_date(date: Column) -> Column:
    """The yyyy-MM-dd text as a date; null when it is not a real date in that form."""
    text = date.cast("string")
    return F.when(F.regexp_like(F.coalesce(text, F.lit("")), F.lit(DATE_TEXT)), F.try_to_date(text, "yyyy-MM-dd"))


def line_revenue() -> Column:
    """Quantity times price as an exact decimal, null when either is null."""
    return F.col("Quantity").cast("decimal(20,0)") * F.col("Price").cast(PRICE)


def units_revenue() -> list[Column]:
    return [
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).cast(MONEY).alias("revenue"),
    ]


def with_sale_date(sales: DataFrame, name: str = "Date") -> DataFrame:
    return sales.withColumn(name, sale_date(F.col("Date")))


def daily_product_sales(sales: DataFrame) -> DataFrame:
    """Units and revenue per store, product and day."""
    return (
        with_sale_date(sales)
        .where(F.col("Store_ID").isNotNull() & F.col("Product_ID").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Store_ID", "Product_ID", "Date")
        .agg(*units_revenue())
    )


def daily_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Units and revenue per day (optionally per ``by`` columns too)."""
    sales = with_sale_date(sales).where(F.col("Date").isNotNull())
    for c in by:
        sales = sales.where(F.col(c).isNotNull())
    return sales.groupBy(*by, "Date").agg(*units_revenue())


def sales_trend(sales: DataFrame, by: Sequence[str] = (), days: int = 7) -> DataFrame:
    """Daily units and revenue, change since the previous selling day, trailing units.

    ``units_change`` compares with the latest earlier date that has sales;
    ``units_7d`` sums units over the ``days`` calendar days ending on the
    date. Gaps are not filled. The window runs over the per-day totals.
    """
    daily = daily_totals(sales, by)
    ordered = Window.partitionBy(*by).orderBy("Date")
    trailing = Window.partitionBy(*by).orderBy(F.unix_date("Date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        *by,
        "Date",
        "units",
        "revenue",
        (F.col("units") - F.lag("units").over(ordered)).alias("units_change"),
        F.sum("units").over(trailing).cast("bigint").alias("units_7d"),
    )


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k (a global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_totals(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID").agg(*units_revenue())


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units, ties by product ID; null units rank last."""
    order = [F.col("units").desc_nulls_last(), F.col("Product_ID").asc()]
    return ranked_top(product_totals(sales), k, order).select("rank", "Product_ID", "units", "revenue")


def store_sales(sales: DataFrame) -> DataFrame:
    """Records, units and revenue per store over the whole period."""
    return (
        sales.where(F.col("Store_ID").isNotNull())
        .groupBy("Store_ID")
        .agg(F.count(F.lit(1)).alias("records"), *units_revenue())
    )


def weekly_store_sales(sales: DataFrame) -> DataFrame:
    """Units, revenue and selling days per store and ISO week (weeks start on Monday)."""
    dated = with_sale_date(sales).where(F.col("Store_ID").isNotNull() & F.col("Date").isNotNull())
    return dated.groupBy("Store_ID", F.trunc("Date", "week").alias("week_start")).agg(
        *units_revenue(), F.count_distinct("Date").alias("selling_days")
    )


def validation_reason() -> Column:
    """First failing rule of a sales record, null when it passes."""
    missing = F.lit(False)
    for c in SALES_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, "missing_field")
        .when(~F.regexp_like("Store_ID", F.lit(STORE_CODE)), "bad_store")
        .when(~F.regexp_like("Product_ID", F.lit(PRODUCT_CODE)), "bad_product")
        .when(sale_date(F.col("Date")).isNull(), "bad_date")
        .when(F.col("Quantity") <= 0, "bad_quantity")
        .when(F.col("Price") <= 0, "bad_price")
    )


def validate_sales(sales: DataFrame) -> DataFrame:
    """Every record with ``reason`` = its first failing rule, or null when usable."""
    return sales.select(*SALES_COLUMNS, validation_reason().alias("reason"))


def quarantine_sales(sales: DataFrame, quarantine_table: str) -> DataFrame:
    """Every record with its first failing rule, null when usable.

    Rejects are written to ``quarantine_table`` and the number of records per
    reason ('ok' for usable ones) to ``<quarantine_table>_reasons``.
    """
    checked = validate_sales(sales)
    save_table(checked.where(F.col("reason").isNotNull()), quarantine_table)
    reasons = checked.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason"))
    save_table(reasons.agg(F.count(F.lit(1)).alias("records")), f"{quarantine_table}_reasons")
    return checked


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def monthly_top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of each calendar month (ties by product ID)."""
    dated = with_sale_date(sales).where(F.col("Product_ID").isNotNull() & F.col("Date").isNotNull())
    monthly = dated.groupBy(month_start(F.col("Date")).alias("month"), "Product_ID").agg(*units_revenue())
    w = Window.partitionBy("month").orderBy(F.col("units").desc_nulls_last(), F.col("Product_ID").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "Product_ID", "units", "revenue")
    )


def product_share_of_store(sales: DataFrame) -> DataFrame:
    """Each product's share of its store's revenue."""
    pairs = (
        sales.where(F.col("Store_ID").isNotNull() & F.col("Product_ID").isNotNull())
        .groupBy("Store_ID", "Product_ID")
        .agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"))
    )
    store_total = F.sum("revenue").over(Window.partitionBy("Store_ID")).cast(MONEY)
    pairs = pairs.withColumn("store_revenue", store_total)
    share = F.when(F.col("store_revenue") != 0, F.col("revenue").cast("double") / F.col("store_revenue").cast("double"))
    return pairs.withColumn("share", share)


def revenue_pareto_products(sales: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The smallest set of top-revenue products reaching ``threshold`` of all revenue.

    Products are ordered by revenue, then ID. They are first dealt into bands of
    similar revenue, about 1.5 percent wide: a window over the band totals (a few
    thousand rows at most, however many products there are) says what precedes
    each band, and the running sums inside the bands are windows of their own.
    """
    products = product_totals(sales).where(F.col("revenue") > 0).select(
        "Product_ID", "revenue", F.floor(F.log(F.col("revenue").cast("double")) * 64).alias("_band")
    )
    higher = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = products.groupBy("_band").agg(F.sum("revenue").cast(MONEY).alias("_sum"), F.count(F.lit(1)).alias("_n")).select(
        "_band",
        F.coalesce(F.sum("_sum").over(higher), F.lit(0)).cast(MONEY).alias("_sum_above"),
        F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_n_above"),
        F.sum("_sum").over(Window.partitionBy()).cast("double").alias("_total"),
    )
    order = Window.partitionBy("_band").orderBy(F.col("revenue").desc(), F.col("Product_ID").asc())
    running = F.col("_sum_above") + F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = products.join(bands, "_band").select(
        "Product_ID",
        "revenue",
        (F.col("_n_above") + F.row_number().over(order)).cast("int").alias("rank"),
        (running.cast("double") / F.col("_total")).alias("cum_share"),
        ((running - F.col("revenue")).cast("double") / F.col("_total")).alias("_before"),
    )
    return ranked.where(F.col("_before") < threshold).select("rank", "Product_ID", "revenue", "cum_share")


def price_stats_per_product(sales: DataFrame) -> DataFrame:
    """Observed price range, mean price and quantity-weighted price per product."""
    rows = sales.where(F.col("Product_ID").isNotNull() & F.col("Price").isNotNull())
    qty = F.sum("Quantity")
    weighted = F.sum(line_revenue()).cast("double") / qty.cast("double")
    return rows.groupBy("Product_ID").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.avg("Price").alias("avg_price"),
        F.when(qty != 0, weighted).alias("weighted_price"),
    )


def cumulative_store_sales(sales: DataFrame) -> DataFrame:
    """Per store and day: units, revenue and their running totals through the period."""
    daily = daily_totals(sales, ["Store_ID"])
    upto = Window.partitionBy("Store_ID").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "Store_ID",
        "Date",
        "units",
        "revenue",
        F.coalesce(F.sum("units").over(upto), F.lit(0)).cast("bigint").alias("cum_units"),
        F.coalesce(F.sum("revenue").over(upto), F.lit(0)).cast(MONEY).alias("cum_revenue"),
    )


def store_sales_gaps(sales: DataFrame) -> DataFrame:
    """Calendar days without a sale strictly between each store's first and last selling day."""
    days = with_sale_date(sales).where(F.col("Store_ID").isNotNull() & F.col("Date").isNotNull()) \
        .select("Store_ID", "Date").distinct()
    spans = days.groupBy("Store_ID").agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    inner_first, inner_last = F.date_add("first", 1), F.date_sub("last", 1)
    between = F.when(inner_first <= inner_last, F.sequence(inner_first, inner_last))
    calendar = spans.select("Store_ID", F.explode(between).alias("Date"))
    missing = calendar.join(days, ["Store_ID", "Date"], "left_anti")
    run_id = F.date_sub(F.col("Date"), F.row_number().over(Window.partitionBy("Store_ID").orderBy("Date")).cast("int"))
    missing = missing.withColumn("_run", run_id)
    return missing.select(
        "Store_ID",
        F.col("Date").alias("missing_date"),
        F.count(F.lit(1)).over(Window.partitionBy("Store_ID", "_run")).cast("int").alias("gap_length"),
    )


def iso_weekday(date: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(date) + 1).cast("int")


def store_weekday_profile(sales: DataFrame) -> DataFrame:
    """Per store and weekday it trades: selling days, units and average units per day."""
    dated = with_sale_date(sales).where(F.col("Store_ID").isNotNull() & F.col("Date").isNotNull())
    return (
        dated.groupBy("Store_ID", iso_weekday(F.col("Date")).alias("weekday"))
        .agg(F.count_distinct("Date").alias("selling_days"), F.sum("Quantity").cast("bigint").alias("units"))
        .withColumn("avg_units", F.col("units").cast("double") / F.col("selling_days"))
    )


def product_first_last_sale(sales: DataFrame) -> DataFrame:
    """First and last sale date, number of stores and selling days per product."""
    dated = with_sale_date(sales).where(F.col("Product_ID").isNotNull())
    return dated.groupBy("Product_ID").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count_distinct("Store_ID").alias("stores"),
        F.count_distinct("Date").alias("selling_days"),
    )


def approx_quantity_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quantity per sale, per store (GK sketch)."""
    rows = sales.where(F.col("Store_ID").isNotNull() & F.col("Quantity").isNotNull())
    qs = F.percentile_approx("Quantity", [0.5, 0.9], accuracy)
    return rows.groupBy("Store_ID").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "Store_ID", "n", F.col("_q")[0].cast("bigint").alias("q50"), F.col("_q")[1].cast("bigint").alias("q90")
    )


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a mergeable HLL sketch; exact for small counts."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_products_per_store(sales: DataFrame) -> DataFrame:
    """Approximate number of distinct products each store sold."""
    rows = sales.where(F.col("Store_ID").isNotNull() & F.col("Product_ID").isNotNull())
    return rows.groupBy("Store_ID").agg(approx_distinct("Product_ID").cast("bigint").alias("products_est"))


def store_revenue_rank(sales: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month, with their share of the month."""
    dated = with_sale_date(sales).where(F.col("Store_ID").isNotNull() & F.col("Date").isNotNull())
    monthly = dated.groupBy(month_start(F.col("Date")).alias("month"), "Store_ID").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY).alias("revenue")
    )
    by_month = Window.partitionBy("month")
    total = F.sum("revenue").over(by_month)
    return monthly.select(
        "month",
        "Store_ID",
        "revenue",
        F.dense_rank().over(by_month.orderBy(F.col("revenue").desc())).cast("int").alias("dense_rank"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def publish_reports(sales: DataFrame, prefix: str = "", k: int = 10) -> dict[str, DataFrame]:
    """Save daily_product_sales, store_sales and top_products as catalog tables."""
    return {
        "daily_product_sales": save_table(daily_product_sales(sales), f"{prefix}daily_product_sales"),
        "store_sales": save_table(store_sales(sales), f"{prefix}store_sales"),
        "top_products": save_table(top_products(sales, k), f"{prefix}top_products"),
    }


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a frame for the session, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def query(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None,
          args: dict | None = None) -> DataFrame:
    """Run SQL over registered views, binding named parameters."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args)


# Units and record count per product for one store, as parameterised SQL.
STORE_PRODUCT_SQL = """
SELECT Product_ID, CAST(SUM(Quantity) AS BIGINT) AS units, COUNT(*) AS records
FROM sales
WHERE Store_ID = :store AND Product_ID IS NOT NULL
GROUP BY Product_ID
"""
