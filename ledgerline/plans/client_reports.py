"""How clients and members use the service: paths they follow, refused logins, profiles, failing requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.tables import save_table, stage
from ledgerline.plans.log_jobs import final_log_table, fresh_name
from ledgerline.plans.log_reports import is_server_error, payload_fields
from ledgerline.sources.logs import event_time, hour_of

#: From looking at a product to paying.
PURCHASE_PATHS = ("/product/view", "/cart/add", "/order/create", "/payment/confirm")


def _timed_requests(final: DataFrame) -> DataFrame:
    """Requests of known clients with a readable event time, as ``_t``."""
    timed = final.withColumn("_t", event_time(F.col("time")))
    return timed.where(F.col("clientIp").isNotNull() & F.col("_t").isNotNull())


def path_steps(final: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often one path follows another in a client's session, also when both are the same.

    Requests are ordered within each client and hour. The last request of an hour is
    followed by the first one of the client's next active hour, so even the busiest
    client's requests are sorted by many tasks.
    """
    requests = _timed_requests(final).select("clientIp", "_t", "traceId", "path", hour_of(F.col("_t")).alias("_hour"))
    request = F.struct("_t", "traceId", "path")
    hours = requests.groupBy("clientIp", "_hour").agg(F.min(request).alias("_first"))
    hours = hours.withColumn("_first", F.lead("_first").over(Window.partitionBy("clientIp").orderBy("_hour")))
    inside = F.lead(request).over(Window.partitionBy("clientIp", "_hour").orderBy("_t", "traceId", "path"))
    followed = requests.withColumn("_next", inside).join(
        hours.withColumnsRenamed({"clientIp": "_client", "_hour": "_h"}),
        (F.col("clientIp") == F.col("_client")) & (F.col("_hour") == F.col("_h")) & F.col("_next").isNull(), "left",
    ).withColumn("_next", F.coalesce("_next", "_first"))
    steps = followed.where(F.col("_next._t") - F.col("_t") <= F.lit(dt.timedelta(minutes=gap_minutes)))
    counted = steps.groupBy(F.col("path").alias("from_path"), F.col("_next.path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("clientIp").alias("clients")
    )
    return counted.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_path")))


def refused_peaks(final: DataFrame, span_minutes: int = 10) -> DataFrame:
    """Each client's refused requests (401, 403) and the most of them within one span.

    Spans start at any refused request and include both ends. Requests are counted per
    slice of time as long as a span; each slice also sees the requests of the next one,
    so a client with very many refusals is spread over its slices.
    """
    span = span_minutes * 60_000_000
    since = F.col("_t") - F.lit("1970-01-01").cast("timestamp_ntz")
    refused = _timed_requests(final).where(F.col("statusCode").isin("401", "403"))
    moments = refused.groupBy("clientIp", "_t").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_us", (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
    )
    own = F.floor(F.col("_us") / F.lit(span))
    sliced = moments.withColumn("_own", own).withColumn("_slice", F.explode(F.array("_own", F.col("_own") - 1)))
    ahead = Window.partitionBy("clientIp", "_slice").orderBy("_us").rangeBetween(0, span)
    starts = sliced.withColumn("_peak", F.sum("_n").over(ahead)).where("_slice = _own")
    return starts.groupBy("clientIp").agg(
        F.sum("_n").alias("failures"), F.max("_peak").alias("peak_failures"),
        F.max_by("_t", F.struct("_peak", -F.col("_us"))).alias("peak_start"),
    )


def funnel_steps(final: DataFrame, paths: Sequence[str] = PURCHASE_PATHS) -> DataFrame:
    """Clients that complete each of the ``paths`` in order, with their share of those at the first.

    Only successful requests count, each strictly later than the one before. For every
    client and hour it is worked out how far the hour leads from each step on; a client's
    hours, of which there are few, are then followed in order. So many tasks share the
    busiest client's requests.
    """
    successful = _timed_requests(final).where(F.startswith("statusCode", F.lit("2")) & F.col("path").isin(*paths))
    requests = successful.select("clientIp", "path", "_t", hour_of(F.col("_t")).alias("_hour"))
    in_hour = Window.partitionBy("clientIp", "_hour")
    # _from_i_j: when a client that has done i steps before this hour does step j
    for done in range(len(paths)):
        for step in range(done + 1, len(paths) + 1):
            fits = F.col("path") == paths[step - 1]
            if step > done + 1:
                fits = fits & (F.col("_t") > F.col(f"_from_{done}_{step - 1}"))
            requests = requests.withColumn(f"_from_{done}_{step}", F.min(F.when(fits, F.col("_t"))).over(in_hour))
    reached = [
        F.lit(done) + sum(F.max(F.col(f"_from_{done}_{step}")).isNotNull().cast("int") for step in range(done + 1, len(paths) + 1))
        for done in range(len(paths))
    ]
    hours = requests.groupBy("clientIp", "_hour").agg(F.array(*reached, F.lit(len(paths))).alias("_leads_to"))
    in_order = F.array_sort(F.collect_list(F.struct("_hour", "_leads_to")))
    clients = hours.groupBy("clientIp").agg(
        F.aggregate(in_order, F.lit(0), lambda done, hour: F.get(hour["_leads_to"], done)).alias("_done")
    )
    counts = [F.count(F.when(F.col("_done") >= step, 1)) for step in range(1, len(paths) + 1)]
    steps = [F.struct(F.lit(i).alias("step"), F.lit(path).alias("path"), n.alias("clients"), F.try_divide(n, counts[0]).alias("share"))
             for i, (path, n) in enumerate(zip(paths, counts), 1)]
    return clients.agg(F.array(*steps).alias("_steps")).select(F.inline("_steps"))


def latest_profiles(final: DataFrame) -> DataFrame:
    """Each member's profile from the latest request that carries the email, without passwords."""
    times = final.select("traceId", "time", "request", F.lit(None).cast("string").alias("response"))
    parsed = payload_fields(times, keep=("time",)).where((F.col("side") == "request") & F.col("email").isNotNull())
    profile = ["name", "phoneNumber", "address"]
    return parsed.groupBy(F.lower("email").alias("email")).agg(
        F.max(F.struct("time", "traceId", *profile)).alias("_latest"),
        F.count(F.lit(1)).alias("requests"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    ).select("email", *[f"_latest.{name}" for name in profile], "requests", "first_time", "last_time")


def server_error_risk(final: DataFrame) -> DataFrame:
    """Each request's estimated risk of a server error, from its path, method, hour and client's traffic.

    A logistic regression learns from three quarters of the traces; ``held_out`` marks
    the rest, on which the estimates can be judged. Without both outcomes among the
    training rows the risk is the share of errors there.
    """
    traffic = final.groupBy("clientIp").agg(F.log1p(F.count(F.lit(1))).alias("traffic"))
    known = final.where(F.col("traceId").isNotNull() & F.col("statusCode").isNotNull())
    requests = known.join(traffic, "clientIp", "left").select(
        "traceId", (F.crc32("traceId") % 4 == 0).alias("held_out"),
        is_server_error(F.col("statusCode")).cast("int").alias("server_error"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("path", "method")],
        F.coalesce(F.date_format(event_time(F.col("time")), "HH"), F.lit("")).alias("hour"),
        F.coalesce("traffic", F.lit(0.0)).alias("traffic"),
    )
    staged = final.sparkSession.read.parquet(stage(requests, "error-features"))
    hashed = FeatureHasher(inputCols=["path", "method", "hour", "traffic"], outputCol="features", numFeatures=4096)
    rows = hashed.transform(staged)
    learn = rows.where(~F.col("held_out"))
    base = learn.agg(F.avg("server_error")).first()[0] or 0.0
    columns = ["traceId", "held_out", "server_error"]
    if base in (0.0, 1.0):
        return rows.select(*columns, F.lit(base).alias("risk"))
    model = LogisticRegression(labelCol="server_error", regParam=0.001).fit(learn)
    return model.transform(rows).select(*columns, vector_to_array("probability")[1].alias("risk"))


def path_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_steps(final_log_table(spark, tables_dir))


def auth_failure_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refused_peaks(final_log_table(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_steps(final_log_table(spark, tables_dir))


def member_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members' latest profiles, saved as a table."""
    return save_table(latest_profiles(final_log_table(spark, tables_dir)), fresh_name("members"))


def server_error_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return server_error_risk(final_log_table(spark, tables_dir))
