"""Why sales change: monthly revenue drivers, product trends and demand shapes, and the cleaned sales table."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.tables import save_table, stage
from ledgerline.plans.log_jobs import fresh_name
from ledgerline.plans.retail import MONEY, PRICE, SALES_COLUMNS, sale_date, units_revenue, with_sale_date
from ledgerline.plans.retail_jobs import sales_of


def revenue_drivers(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue change, split into volume, price and range effects.

    A product sold in both months changes revenue by its units at the earlier average
    price (volume) and by the rest (price); one that enters or leaves the range, or
    has no positive units in one of the months, counts wholly as range. Months without
    a preceding month of sales are left out. Every monthly total is also handed to the
    following month, so both months meet in one aggregation instead of a join.
    """
    monthly = with_sale_date(sales).dropna(subset=SALES_COLUMNS).groupBy(
        "Store_ID", "Product_ID", F.trunc("Date", "month").alias("_month")
    ).agg(*units_revenue())
    roles = F.explode(F.array(
        F.struct(F.col("_month").alias("month"), F.lit(True).alias("now")),
        F.struct(F.add_months("_month", 1).alias("month"), F.lit(False).alias("now")),
    ))
    handed = monthly.withColumn("_r", roles).select("Store_ID", "Product_ID", "_r.*", "units", "revenue")

    def total(value: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(value))), F.lit(0))

    products = handed.groupBy("Store_ID", "Product_ID", "month").agg(
        total("units", True).alias("u1"), total("revenue", True).alias("r1"),
        total("units", False).alias("u0"), total("revenue", False).alias("r0"),
        F.max("now").alias("now"), F.max(~F.col("now")).alias("before"),
    )
    change = (F.col("r1") - F.col("r0")).cast("double")
    stays = (F.col("u0") > 0) & (F.col("u1") > 0)
    volume = F.when(stays, (F.col("u1") - F.col("u0")) * F.col("r0").cast("double") / F.col("u0")).otherwise(0.0)
    return products.withColumn("_volume", volume).groupBy("Store_ID", "month").agg(
        F.sum("r1").cast(MONEY).alias("revenue"),
        F.sum("r0").cast(MONEY).alias("prev_revenue"),
        F.sum("_volume").alias("volume_effect"),
        F.sum(F.when(stays, change - F.col("_volume")).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(stays, 0.0).otherwise(change)).alias("range_effect"),
        F.max("now").alias("now"), F.max("before").alias("before"),
    ).where("now and before").drop("now", "before")


def _sales_by_week(sales: DataFrame) -> DataFrame:
    """Dated sales of known products, with the number of their Monday-based week."""
    dated = with_sale_date(sales).where(F.col("Product_ID").isNotNull() & F.col("Date").isNotNull())
    return dated.withColumn("week", F.floor(F.date_diff("Date", F.lit("1970-01-05").cast("date")) / 7))


def trend_slopes(sales: DataFrame) -> DataFrame:
    """Least-squares slope of each product's weekly units over the weeks of the whole table.

    Weeks without sales count as zero, so the slope follows from two sums per product
    and the ends of the week axis; no empty weeks are generated.
    """
    weekly = _sales_by_week(sales)
    first, last = (weekly.select(end("week")).scalar() for end in (F.min, F.max))
    sums = weekly.groupBy("Product_ID").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("Quantity") * F.col("week")), F.lit(0)).alias("_weighted"),
    ).withColumns({"_ends": first + last, "_n": (last - first + 1).cast("double")})
    n = F.col("_n")
    slope = F.when(n > 1, 6 * (2 * F.col("_weighted") - F.col("_ends") * F.col("units")) / (n * (n * n - 1)))

    def settled(value: Column) -> Column:
        return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)

    relative = F.when(F.col("units") > 0, F.col("slope") * n / F.col("units"))
    return sums.withColumn("slope", settled(slope)).select(
        "Product_ID", "units", "slope", settled(relative).alias("relative_slope")
    )


def demand_clusters(sales: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Products grouped by the shape of their weekly demand, whatever their volume.

    A product's curve holds each week's share of its units (weeks of net returns count
    as zero). Products without sold units have no shape and are left out.
    """
    weekly = _sales_by_week(sales)
    first, last = (weekly.select(end("week")).scalar() for end in (F.min, F.max))
    sold = weekly.groupBy("Product_ID", "week").agg(F.sum("Quantity").alias("units")).where("units > 0")
    curves = sold.groupBy("Product_ID").agg(
        F.sum("units").alias("units"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("_by_week")
    ).withColumn("_weeks", F.sequence(first, last))
    share = F.transform("_weeks", lambda w: F.coalesce(F.try_element_at("_by_week", w), F.lit(0)) / F.col("units"))
    path = stage(curves.select("Product_ID", "units", share.alias("weekly_share")), "demand-curves")
    shaped = sales.sparkSession.read.parquet(path).withColumn("_curve", array_to_vector("weekly_share"))
    if shaped.isEmpty():
        return shaped.select("Product_ID", F.lit(0).alias("cluster"), "units", "weekly_share")
    model = KMeans(k=k, seed=seed, featuresCol="_curve", predictionCol="cluster").fit(shaped)
    return model.transform(shaped).select("Product_ID", "cluster", "units", "weekly_share")


def _take_back(days: pd.Series, sold: pd.Series, returned: pd.Series) -> pd.Series:
    """For each product's days in order: which units of which sale day every return takes."""
    matches = []
    for product in zip(days, sold, returned):
        open_sales, found = [], []
        for day, units, back in zip(*product):
            if units:
                open_sales.append([day, units])
            while back:
                if not open_sales:
                    found.append({"return_day": day, "sale_day": None, "units": back})
                    break
                taken = min(back, open_sales[-1][1])
                found.append({"return_day": day, "sale_day": open_sales[-1][0], "units": taken})
                back -= taken
                open_sales[-1][1] -= taken
                if not open_sales[-1][1]:
                    open_sales.pop()
        matches.append(found)
    return pd.Series(matches, dtype=object)


def matched_returns(sales: DataFrame) -> DataFrame:
    """The sale days whose units each return day takes back, per store and product.

    A return takes the latest units sold up to its day that no earlier return took; what
    no sale covers has a null ``sale_date``. Records without a store, product, quantity or
    real date are left out. Sales are summed per day first, so a product is a short list
    of days, and only products with returns are looked at.
    """
    dated = with_sale_date(sales).dropna(subset=["Store_ID", "Product_ID", "Quantity", "Date"])
    daily = dated.groupBy("Store_ID", "Product_ID", F.unix_date("Date").alias("day")).agg(
        F.sum(F.greatest("Quantity", F.lit(0))).alias("sold"), F.sum(-F.least("Quantity", F.lit(0))).alias("returned")
    )
    products = daily.groupBy("Store_ID", "Product_ID").agg(
        F.array_sort(F.collect_list(F.struct("day", "sold", "returned"))).alias("_days"), F.sum("returned").alias("_returned")
    ).where("_returned > 0")
    take_back = F.pandas_udf(_take_back, "array<struct<return_day int, sale_day int, units long>>")
    return products.select("Store_ID", "Product_ID", F.inline(take_back("_days.day", "_days.sold", "_days.returned"))).select(
        "Store_ID", "Product_ID", F.date_from_unix_date("return_day").alias("return_date"),
        F.date_from_unix_date("sale_day").alias("sale_date"), "units",
    )


def repaired_sales(sales: DataFrame) -> DataFrame:
    """Every record with its typed and repaired fields under ``clean``, null when it cannot be used.

    Spaces around IDs go, short store numbers get leading zeros and product codes
    capital letters. Returns and bulk quantities are kept.
    """
    store, product = F.trim("Store_ID"), F.translate(F.trim("Product_ID"), ascii_lowercase, ascii_uppercase)
    store = F.when(F.regexp_like(store, F.lit(r"\A[0-9]{1,2}\z")), F.lpad(store, 3, "0")).otherwise(store)
    fields = F.struct(
        sale_date(F.col("Date")).alias("Date"), F.col("Price").try_cast(PRICE).alias("Price"),
        product.alias("Product_ID"), F.col("Quantity"), store.alias("Store_ID"),
        ((store != F.col("Store_ID")) | (product != F.col("Product_ID"))).alias("repaired"),
    )
    typed = sales.withColumn("clean", fields)
    usable = F.regexp_like("clean.Store_ID", F.lit(r"\A[0-9]{3}\z")) \
        & F.regexp_like("clean.Product_ID", F.lit(r"\A[A-Z][0-9]+\z"))
    for name in ("Date", "Price", "Quantity"):
        usable = usable & F.col(f"clean.{name}").isNotNull()
    return typed.withColumn("clean", F.when(usable, F.col("clean")))


def sales_totals(sales: DataFrame) -> DataFrame:
    """Records, units and revenue of every store, product and month, and of all levels above them.

    A column that is left out of a level is null. Records without a store, a product or a
    real date are left out, so null always means all.
    """
    dated = with_sale_date(sales).dropna(subset=["Store_ID", "Product_ID", "Date"])
    return dated.withColumn("month", F.trunc("Date", "month")).cube("Store_ID", "Product_ID", "month").agg(
        F.count(F.lit(1)).alias("records"), *units_revenue()
    )


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals at every level, saved as one table for SQL users."""
    return save_table(sales_totals(sales_of(spark, tables_dir)), fresh_name("sales_cube"))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_returns(sales_of(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_drivers(sales_of(spark, tables_dir))


def product_trend_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_slopes(sales_of(spark, tables_dir))


def product_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_clusters(sales_of(spark, tables_dir))


def clean_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable records, saved as a table; the others go as delivered to ``<table>_quarantine``."""
    table, checked = fresh_name("sales_clean"), repaired_sales(sales_of(spark, tables_dir))
    save_table(checked.where("clean is null").drop("clean"), f"{table}_quarantine")
    return save_table(checked.where("clean is not null").select("clean.*"), table)
