"""Reports over the log feed and the merged log table.

Two inputs recur. *Feed records* are every record the hourly scan reads
(log-*.json files only), with dt and hh of their folder. The *final table* is
the keyed log table after every scheduled load (see
:func:`ledgerline.plans.ingest.catch_up`). Every report is an aggregation or
a window over one of them; nothing is collected to the driver except scalar
totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.json_checks import (
    has_extra_key,
    has_wrong_case_key,
    is_int32,
    is_three_digits,
    lacks_a_field,
    object_map,
    type_class,
    value_type,
)
from ledgerline.functions.json_text import as_json_object, is_json_object
from ledgerline.functions.network import canonical_ip
from ledgerline.functions.payloads import PAYLOAD_FIELDS, changed_keys, masked_payload, payload_struct
from ledgerline.plans.retail import approx_distinct, ranked_top
from ledgerline.sources.logs import LOG_FIELDS, event_time, hour_of, is_blank, is_log_file


def is_error(status: Column) -> Column:
    """Client or server error: status text starting with '4' or '5'."""
    return F.coalesce(F.startswith(status, F.lit("4")) | F.startswith(status, F.lit("5")), F.lit(False))


def is_server_error(status: Column) -> Column:
    return F.coalesce(F.startswith(status, F.lit("5")), F.lit(False))


def all_null(cols=LOG_FIELDS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


# ---- feed records -------------------------------------------------------------

def hourly_traffic(records: DataFrame) -> DataFrame:
    """Requests, errors and mean elapsed time per hour folder and method."""
    return records.where(~all_null()).groupBy("dt", "hh", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_error(F.col("statusCode")), 1)).alias("errors"),
        F.avg("elapsedTimeMillis").alias("mean_elapsed_ms"),
    )


def approx_distinct_clients_per_hour(records: DataFrame) -> DataFrame:
    """Estimated distinct client addresses per hour folder (mergeable HLL sketch)."""
    return records.groupBy("dt", "hh").agg(approx_distinct("clientIp").cast("bigint").alias("clients_est"))


def top_clients(records: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the most records, with their share of all addressed records.

    The total is a subquery over the counts per client, whose shuffle Spark
    reuses, so the feed is parsed once.
    """
    addressed = records.where(F.col("clientIp").isNotNull())
    per_client = addressed.groupBy("clientIp").agg(F.count(F.lit(1)).alias("records"))
    total = per_client.select(F.sum("records")).scalar()
    top = ranked_top(per_client, k, [F.col("records").desc(), F.col("clientIp").asc()])
    return top.select("rank", "clientIp", "records", (F.col("records") / total).alias("share"))


def heavy_hitter_clients(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients sending at least ``share`` of all addressed records, with their counts.

    Counts come from a two-phase aggregation (partial counts per map
    partition), so a client holding a large share of the feed costs one row
    per partition in the shuffle; the threshold is a subquery over these counts.
    """
    addressed = records.where(F.col("clientIp").isNotNull())
    counts = addressed.groupBy("clientIp").agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.select(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= F.lit(share) * total)


def duplicate_trace_report(records: DataFrame) -> DataFrame:
    """Per hour folder, traces seen in two or more records and whether the copies differ."""
    keyed = records.where(F.col("traceId").isNotNull())
    variants = keyed.groupBy("dt", "hh", *LOG_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("dt", "hh", "traceId")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def late_records(records: DataFrame, allowed_lag_hours: float = 1.0) -> DataFrame:
    """Records whose event time is earlier than their folder's start minus the allowed lag."""
    start = F.concat(F.col("dt"), F.lit(" "), F.col("hh"), F.lit(":00:00")).try_cast("timestamp_ntz")
    timed = records.withColumns({"event_time": event_time(F.col("time")), "_start": start})
    allowed = F.lit(dt.timedelta(hours=allowed_lag_hours))
    late = timed.where(F.col("event_time") < F.col("_start") - allowed)
    lag = F.col("_start") - F.col("event_time")
    return late.select(
        "dt", "hh", "file_name", "line_no", "traceId", "event_time",
        lag.cast("interval second").cast("bigint").alias("lag_seconds"),
    )


def traffic_anomaly_hours(records: DataFrame, schedule: DataFrame, window: int = 24, z: float = 3.0) -> DataFrame:
    """Scheduled hour folders whose volume departs from the preceding ``window`` hours.

    The window runs over the list of distinct scheduled hours, which is a
    control table (one row per hour), ordered in time.
    """
    hours = schedule.select(F.col("base_dt").alias("dt"), F.col("p_hh").alias("hh")).distinct()
    counts = records.groupBy("dt", "hh").agg(F.count(F.lit(1)).alias("records"))
    per_hour = hours.join(counts, ["dt", "hh"], "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    w = Window.orderBy("dt", "hh").rowsBetween(-window, -1)
    enough = F.count(F.lit(1)).over(w) >= window
    mean = F.when(enough, F.avg("records").over(w))
    sd = F.when(enough, F.stddev_pop("records").over(w))
    out = per_hour.select("dt", "hh", "records", mean.alias("mean_24h"), sd.alias("sd_24h"))
    dev = F.abs(F.col("records") - F.col("mean_24h"))
    flag = (
        F.when(F.col("mean_24h").isNull(), False)
        .when(F.col("sd_24h") > 0, dev > z * F.col("sd_24h"))
        .otherwise(dev != 0)
    )
    return out.withColumn("is_anomaly", flag)


# ---- raw lines ----------------------------------------------------------------

def line_defect(line: Column, parsed: Column | None = None) -> Column:
    """First defect of a raw log line, null for a good line.

    ``parsed`` is the line's JSON object as VARIANT, null when it is none (parsing
    once and reusing it keeps the check to one JSON parse per line).
    """
    v = as_json_object(line) if parsed is None else parsed
    trace = F.try_variant_get(v, "$['traceId']", "variant")
    elapsed = F.try_variant_get(v, "$['elapsedTimeMillis']", "variant")
    status = F.try_variant_get(v, "$['statusCode']", "variant")
    good_trace = (value_type(trace) == "STRING") & (F.length(F.try_variant_get(trace, "$", "string")) > 0)
    bad_elapsed = elapsed.isNotNull() & ~F.is_variant_null(elapsed) & ~is_int32(elapsed)
    bad_status = status.isNotNull() & ~F.is_variant_null(status) & ~is_three_digits(status)
    return (
        F.when(is_blank(line), "blank")
        .when(v.isNull(), "not_json")
        .when(~F.coalesce(good_trace, F.lit(False)), "no_trace_id")
        .when(F.coalesce(bad_elapsed, F.lit(False)), "bad_elapsed")
        .when(F.coalesce(bad_status, F.lit(False)), "bad_status")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines of scanned files with their defect (null when good)."""
    scanned = lines.where(is_log_file(F.col("file_name"))).withColumn("_v", as_json_object(F.col("line")))
    return scanned.withColumn("reason", line_defect(F.col("line"), F.col("_v"))).drop("_v")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Unusable lines of scanned files with the first reason that applies."""
    return bad_lines(classify_lines(lines))


def bad_lines(classified: DataFrame) -> DataFrame:
    """The classified lines that have a defect."""
    return classified.where(F.col("reason").isNotNull()).select("dt", "hh", "file_name", "line_no", "reason", "line")


def line_health_per_hour(classified: DataFrame) -> DataFrame:
    """Good and bad line counts per hour folder of classified lines."""
    return classified.groupBy("dt", "hh").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
        F.count("reason").alias("bad_lines"),
    )


def validation_summary(lines: DataFrame) -> DataFrame:
    """Per hour folder: lines by defect class, and files and lines the scan ignores."""
    matched = is_log_file(F.col("file_name"))
    obj = is_json_object(F.col("line"))
    keys = F.when(obj, F.json_object_keys(F.col("line")))
    marked = lines.withColumns({"_m": matched, "_blank": is_blank(F.col("line")), "_obj": obj, "_keys": keys})
    in_scan = F.col("_m")
    return marked.groupBy("dt", "hh").agg(
        F.count(F.when(in_scan, 1)).alias("lines"),
        F.count(F.when(in_scan & F.col("_blank"), 1)).alias("blank"),
        F.count(F.when(in_scan & ~F.col("_blank") & ~F.col("_obj"), 1)).alias("not_json"),
        F.count(F.when(in_scan & F.col("_obj") & has_wrong_case_key(F.col("_keys")), 1)).alias("wrong_case"),
        F.count(F.when(in_scan & F.col("_obj") & lacks_a_field(F.col("_keys")), 1)).alias("missing"),
        F.count(F.when(in_scan & F.col("_obj") & has_extra_key(F.col("_keys")), 1)).alias("extra"),
        F.count_distinct(F.when(~in_scan, F.col("file_name"))).alias("ignored_files"),
        F.count(F.when(~in_scan, 1)).alias("ignored_lines"),
    )


def file_inventory(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every delivered file with whether the scan reads it, plus scheduled folders without files."""
    runs = schedule.groupBy(F.col("base_dt").alias("dt"), F.col("p_hh").alias("hh")).agg(
        F.count(F.lit(1)).alias("runs")
    )
    files = lines.groupBy("dt", "hh", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    files = files.withColumn("matched", is_log_file(F.col("file_name")))
    listed = files.join(runs, ["dt", "hh"], "left")
    folders = files.select("dt", "hh").distinct()
    empty = runs.join(folders, ["dt", "hh"], "left_anti").select(
        "dt", "hh", F.lit(None).cast("string").alias("file_name"), F.lit(False).alias("matched"),
        F.lit(0).cast("bigint").alias("lines"), "runs",
    )
    cols = ["dt", "hh", "file_name", "matched", "lines", "runs"]
    return listed.select(*cols).unionByName(empty.select(*cols)).withColumn(
        "runs", F.coalesce("runs", F.lit(0)).cast("bigint")
    )


def infer_log_schema(lines: DataFrame) -> DataFrame:
    """Per top-level key of the scanned JSON objects: how many lines have it and its type."""
    objs = lines.where(is_log_file(F.col("file_name")) & is_json_object(F.col("line")))
    entries = objs.select(F.explode(object_map(F.col("line"))).alias("key", "value"))
    classes = entries.select("key", type_class(F.col("value")).alias("cls"))
    per_key = classes.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines_with_key"),
        F.array_sort(F.collect_set(F.when(F.col("cls") != "null", F.col("cls")))).alias("_set"),
    )
    s = F.col("_set")
    dtype = (
        F.when(s == F.array(F.lit("string")), "string")
        .when(s == F.array(F.lit("integer")), "bigint")
        .when((s == F.array(F.lit("fraction"), F.lit("integer"))) | (s == F.array(F.lit("fraction"))), "double")
        .when(s == F.array(F.lit("boolean")), "boolean")
        .otherwise("string")
    )
    return per_key.select(F.col("key").alias("column_name"), dtype.alias("data_type"), "lines_with_key")


# ---- the final table ----------------------------------------------------------

def path_latency_stats(final: DataFrame) -> DataFrame:
    return final.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("elapsedTimeMillis").alias("timed"),
        F.min("elapsedTimeMillis").alias("min_ms"),
        F.max("elapsedTimeMillis").alias("max_ms"),
        F.avg("elapsedTimeMillis").alias("mean_ms"),
    )


def path_latency_percentiles(final: DataFrame, accuracy: int = 10000) -> DataFrame:
    timed = final.where(F.col("path").isNotNull() & F.col("elapsedTimeMillis").isNotNull())
    qs = F.percentile_approx("elapsedTimeMillis", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("path").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "path", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])]
    )


def distinct_clients_per_day(final: DataFrame) -> DataFrame:
    timed = final.withColumn("_t", event_time(F.col("time"))).where(F.col("_t").isNotNull())
    return timed.groupBy(F.to_date("_t").alias("event_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("clientIp").alias("clients"),
        F.count_distinct("traceId").alias("traces"),
    )


def top_paths(final: DataFrame, k: int = 5) -> DataFrame:
    per_path = final.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(is_error(F.col("statusCode")), 1)).alias("errors")
    )
    return ranked_top(per_path, k, [F.col("requests").desc(), F.col("path").asc()]).select(
        "rank", "path", "requests", "errors"
    )


def error_rate_by_path_hour(final: DataFrame) -> DataFrame:
    timed = final.withColumn("_t", event_time(F.col("time"))).where(F.col("path").isNotNull() & F.col("_t").isNotNull())
    return (
        timed.groupBy("path", hour_of(F.col("_t")).alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(is_error(F.col("statusCode")), 1)).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def client_sessions(final: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each client's requests grouped into sessions split by more than ``gap_minutes`` of silence.

    A gap of exactly ``gap_minutes`` continues a session. Requests are first joined into
    stretches per client, hour and path, so that many tasks share the busiest client's
    requests; sessions are then made of the stretches, of which there are few.
    """
    timed = final.withColumn("_t", event_time(F.col("time"))).where(
        F.col("clientIp").isNotNull() & F.col("_t").isNotNull()
    )
    gap = F.lit(dt.timedelta(minutes=gap_minutes))
    requests = timed.select("clientIp", "_t", "path", hour_of(F.col("_t")).alias("_hour"))
    in_hour = Window.partitionBy("clientIp", "_hour").orderBy("_t")
    silence = F.when(F.col("_t") - F.lag("_t").over(in_hour) > gap, 1).otherwise(0)
    stretches = requests.withColumn("_silence", silence).withColumn("_stretch", F.sum("_silence").over(in_hour)).groupBy(
        "clientIp", "_hour", "_stretch", "path"
    ).agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_requests"))
    in_order = Window.partitionBy("clientIp").orderBy("_start", "_end", "path")
    so_far = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_start") - so_far > gap, 1).otherwise(0)
    return stretches.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order)).groupBy(
        "clientIp", "_session"
    ).agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_requests").alias("requests"),
        F.count_distinct("path").alias("paths"),
    ).drop("_session")


def payload_fields(final: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per trace (request, response) with the five personal fields parsed out.

    ``keep`` names columns of the log table to carry along.
    """
    keyed = final.where(F.col("traceId").isNotNull())
    sides = F.explode(F.array(
        F.struct(F.lit("request").alias("side"), payload_struct(F.col("request")).alias("p")),
        F.struct(F.lit("response").alias("side"), payload_struct(F.col("response")).alias("p")),
    ))
    return keyed.select("traceId", *keep, sides.alias("_x")).select(
        "traceId", *keep, F.col("_x.side").alias("side"), *[F.col("_x.p")[n].alias(n) for n in PAYLOAD_FIELDS]
    )


def mask_payloads(final: DataFrame) -> DataFrame:
    return final.withColumns({"request": masked_payload(F.col("request")), "response": masked_payload(F.col("response"))})


def request_response_diff(final: DataFrame) -> DataFrame:
    """The payload fields in which each trace's response differs from its request."""
    keyed = final.where(F.col("traceId").isNotNull())
    changed = F.struct(changed_keys(F.col("request"), F.col("response")).alias("changed_keys"))
    # Spark cannot move the filter on the keys below inline, which would compare the payloads again.
    return keyed.select("traceId", F.inline(F.array(changed))).where(F.size("changed_keys") > 0)


def status_code_counts(final: DataFrame) -> DataFrame:
    return final.groupBy("statusCode").agg(F.count(F.lit(1)).alias("n"))


def canonical_client_counts(final: DataFrame) -> DataFrame:
    """Requests and traces per client, however its address is written.

    ``final`` has one row per trace. Addresses are rewritten once each, after counting.
    """
    written = final.groupBy("clientIp").agg(F.count(F.lit(1)).alias("requests"), F.count("traceId").alias("traces"))
    return written.groupBy(canonical_ip(F.col("clientIp")).alias("client")).agg(
        F.sum("requests").alias("requests"), F.sum("traces").alias("traces")
    )


# Per-batch summary of the log table, as SQL over the catalog table log_ingest.
BATCH_SUMMARY_SQL = """
SELECT p_dt, p_hh,
       COUNT(*) AS rows,
       COUNT(DISTINCT clientIp) AS clients,
       COUNT(CASE WHEN startswith(statusCode, '5') THEN 1 END) AS server_errors,
       MAX(etl_cre_dtm) AS last_load
FROM log_ingest
GROUP BY p_dt, p_hh
"""


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) over consecutive versions of each trace."""
    keyed = history.where(F.col("traceId").isNotNull())
    w = Window.partitionBy("traceId").orderBy("etl_cre_dtm")
    pairs = keyed.select(
        F.lag("statusCode").over(w).alias("from_status"),
        F.col("statusCode").alias("to_status"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("_pos") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def request_emails_and_phones(final: DataFrame) -> DataFrame:
    parsed = final.select(payload_struct(F.col("request")).alias("p"))
    return parsed.select(F.lower(F.col("p.email")).alias("email"), F.col("p.phoneNumber").alias("phone")).where(
        F.col("email").isNotNull()
    )
