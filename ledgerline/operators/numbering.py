"""Numbers every row of a key, also where one key has more rows than a task can sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.merge import newest_first, rank_versions
from ledgerline.operators.tables import stage

#: Rows of one key that a single task may number.
MOST_ROWS = 1_000_000


def number_versions(
    df: DataFrame, keys: Sequence[str], version: str | None, tie_break: Sequence[str], priority: str | None = None,
    rank_col: str = "rn", most_rows: int = MOST_ROWS,
) -> DataFrame:
    """Number each key's rows from 1 without gaps, newest first, in the order of :func:`rank_versions`.

    Null keys form one group. Keys with over ``most_rows`` rows are sorted by ranges over
    many tasks; a row's number is its place in its range after the rows of earlier ranges.
    Rows that are equal in all that is compared may take their places in any order.
    """
    same = lambda a, b: [a[k].eqNullSafe(b[k]) for k in keys]
    large = df.groupBy(*keys).count().where(F.col("count") > most_rows).drop("count")
    large = df.sparkSession.read.parquet(stage(large, "large-keys"))
    if large.isEmpty():
        return rank_versions(df, keys, version, tie_break, priority, rank_col)
    few = rank_versions(df.join(large, same(df, large), "left_anti"), keys, version, tie_break, priority, rank_col)

    order = [*keys, *newest_first(version, tie_break, priority), "_any"]  # the last splits rows that are all equal
    many = df.join(large, same(df, large), "left_semi").withColumn("_any", F.monotonically_increasing_id())
    ranges = many.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # written out, so that a repeated task finds the rows in the same ranges
    ranges = df.sparkSession.read.parquet(stage(ranges, "ranges"))
    sizes = ranges.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", *keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = ranges.withColumn("_place", F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order[len(keys):])))
    joined = placed.join(before, [placed["_range"] == before["_range"], *same(placed, before)])
    number = (F.col("_place") + F.col("_before")).cast("int").alias(rank_col)
    return few.unionByName(joined.select(*[placed[c] for c in df.columns], number))
