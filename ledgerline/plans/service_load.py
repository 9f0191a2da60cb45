"""How many requests the service works on at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.log_jobs import final_log_table
from ledgerline.sources.logs import event_time

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _start_of(unit: int, at: Column) -> Column:
    return at - F.pmod(at, F.lit(unit))


def _moment(at: Column) -> Column:
    """Microseconds since 1970 as a timestamp without a zone."""
    day, rest = F.floor(at / F.lit(24 * HOUR).cast("decimal(20,0)")).cast("int"), F.pmod(at, F.lit(24 * HOUR))
    seconds = (rest / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(day, F.lit(0), F.lit(0), seconds)


def requests_in_progress(final: DataFrame) -> DataFrame:
    """Per clock hour: requests ``started``, the most in progress at one moment, and the first such moment.

    A request is in progress from its event time for as long as it took, both ends
    included; negative times count by their size. Hours without any are left out.

    Every start adds one and every end takes one away. These changes are summed per moment
    and then per minute, so many tasks share a busy hour, and only the list of minutes is
    run through in order. Hours in which nothing changes take over the level before them.
    """
    known = final.select(event_time(F.col("time")).alias("_t"), F.abs(F.col("elapsedTimeMillis").cast("long")).alias("_ms"))
    since = F.col("_t") - F.lit("1970-01-01").cast("timestamp_ntz")
    start = (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
    changes = F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
        F.struct((start + F.col("_ms") * 1000 + 1).alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
    ))
    moments = known.dropna().select(changes.alias("_c")).groupBy("_c.at").agg(
        F.sum("_c.starts").alias("starts"), F.sum("_c.change").alias("change")
    ).withColumn("minute", _start_of(MINUTE, F.col("at")))

    in_order = Window.orderBy("minute")
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        "minute", F.sum("change").over(in_order).alias("after"), (F.sum("change").over(in_order) - F.col("change")).alias("before"),
        F.lead("first").over(in_order).alias("next"),
    )
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    levels = moments.withColumn("so_far", so_far).join(minutes, "minute").select(
        "at", "starts", (F.col("before") + F.col("so_far")).alias("level")
    )
    following = _start_of(HOUR, F.col("minute")) + HOUR
    quiet = minutes.where((F.col("after") > 0) & (following < F.col("next"))).select(
        F.explode(F.sequence(following, F.col("next") - 1, F.lit(HOUR))).alias("at"), F.lit(0).alias("starts"),
        F.col("after").alias("level"),
    )
    return levels.unionByName(quiet).groupBy(_start_of(HOUR, F.col("at")).alias("hour")).agg(
        F.sum("starts").alias("started"), F.max("level").alias("peak"),
        F.max_by("at", F.struct("level", -F.col("at"))).alias("peak_at"),
    ).where("peak > 0").select(_moment(F.col("hour")).alias("event_hour"), "started", "peak", _moment(F.col("peak_at")).alias("peak_at"))


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_in_progress(final_log_table(spark, tables_dir))
