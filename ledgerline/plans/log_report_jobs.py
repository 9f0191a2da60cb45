"""Log reports over a folder of tables (``log_lines``, ``stored_logs``, ``ingest_runs``).

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.tables import new_staging_path, publish_folder, save_table, stage
from ledgerline.plans import log_reports as R
from ledgerline.plans.ingest import STORED_COLUMNS, catch_up, version_history
from ledgerline.plans.log_jobs import (
    feed_of,
    final_log_table,
    fresh_name,
    read_table,
    schedule_of,
    stored_of,
)
from ledgerline.sources.logs import parse_log_records


def feed_records(spark: SparkSession, tables_dir: str, keep=("dt", "hh")) -> DataFrame:
    return feed_of(spark, tables_dir).all_records(keep)


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def hourly_traffic(spark, tables_dir):
    return R.hourly_traffic(feed_records(spark, tables_dir))


def path_latency_stats(spark, tables_dir):
    return R.path_latency_stats(final_log_table(spark, tables_dir))


def path_latency_percentiles(spark, tables_dir):
    return R.path_latency_percentiles(final_log_table(spark, tables_dir))


def distinct_clients_per_day(spark, tables_dir):
    return R.distinct_clients_per_day(final_log_table(spark, tables_dir))


def approx_distinct_clients_per_hour(spark, tables_dir):
    return R.approx_distinct_clients_per_hour(feed_records(spark, tables_dir))


def top_paths(spark, tables_dir, k: int = 5):
    return R.top_paths(final_log_table(spark, tables_dir), k)


def top_clients(spark, tables_dir, k: int = 10):
    return R.top_clients(feed_records(spark, tables_dir), k)


def heavy_hitter_clients(spark, tables_dir):
    return R.heavy_hitter_clients(feed_records(spark, tables_dir))


def error_rate_by_path_hour(spark, tables_dir):
    return R.error_rate_by_path_hour(final_log_table(spark, tables_dir))


def client_sessions(spark, tables_dir):
    return R.client_sessions(final_log_table(spark, tables_dir))


def traffic_anomaly_hours(spark, tables_dir):
    return R.traffic_anomaly_hours(feed_records(spark, tables_dir), schedule_of(spark, tables_dir))


def log_line_quarantine(spark, tables_dir):
    """Bad lines with reasons, saved as a quarantine table; good lines go on to the merge.

    Each line is checked once. ``<table>_hours`` holds the good and bad lines per
    hour folder, and ``<table>_merged`` the log table that the good lines leave.
    """
    table = fresh_name("log_quarantine")
    checked = spark.read.parquet(stage(R.classify_lines(lines_of(spark, tables_dir)), table))
    save_table(R.line_health_per_hour(checked), f"{table}_hours")
    good = parse_log_records(checked.where(F.col("reason").isNull()), keep=["dt", "hh"])
    save_table(catch_up(stored_of(spark, tables_dir), good, schedule_of(spark, tables_dir)), f"{table}_merged")
    return save_table(R.bad_lines(checked), table)


def log_validation_summary(spark, tables_dir):
    return R.validation_summary(lines_of(spark, tables_dir))


def hour_file_inventory(spark, tables_dir):
    return R.file_inventory(lines_of(spark, tables_dir), schedule_of(spark, tables_dir))


def late_record_report(spark, tables_dir, allowed_lag_hours: float = 1.0):
    return R.late_records(feed_records(spark, tables_dir, ("dt", "hh", "file_name", "line_no")), allowed_lag_hours)


def payload_fields(spark, tables_dir):
    return R.payload_fields(final_log_table(spark, tables_dir))


def payload_masking(spark, tables_dir):
    """The final table with personal payload values masked, saved for restricted readers."""
    return save_table(R.mask_payloads(final_log_table(spark, tables_dir)), fresh_name("log_ingest_masked"))


def request_response_diff(spark, tables_dir):
    return R.request_response_diff(final_log_table(spark, tables_dir))


def status_code_counts(spark, tables_dir):
    return R.status_code_counts(final_log_table(spark, tables_dir))


def clientip_canonical_counts(spark, tables_dir):
    return R.canonical_client_counts(final_log_table(spark, tables_dir))


def log_schema_infer(spark, tables_dir):
    return R.infer_log_schema(lines_of(spark, tables_dir))


def log_table_sql(spark, tables_dir):
    """The final table saved as catalog table log_ingest, summarised per batch in SQL."""
    save_table(final_log_table(spark, tables_dir), "log_ingest")
    return spark.sql(R.BATCH_SUMMARY_SQL)


def trace_history(spark, tables_dir):
    """Every version of every trace across all loads, saved as a history table beside the current one."""
    history = version_history(stored_of(spark, tables_dir), feed_records(spark, tables_dir), schedule_of(spark, tables_dir))
    table = fresh_name("log_ingest")
    versions = save_table(history, f"{table}_history")
    save_table(versions.where("is_current").select(*STORED_COLUMNS), table)
    return versions


def trace_status_transitions(spark, tables_dir):
    history = version_history(stored_of(spark, tables_dir), feed_records(spark, tables_dir), schedule_of(spark, tables_dir))
    return R.status_transitions(history)


def duplicate_trace_report(spark, tables_dir):
    return R.duplicate_trace_report(feed_records(spark, tables_dir))


def member_link_components(spark, tables_dir):
    """Member emails linked through shared phone numbers into groups."""
    pairs = spark.read.parquet(stage(R.request_emails_and_phones(final_log_table(spark, tables_dir)), "member-pairs"))
    return connected_components(pairs.select("email"), pairs, "email", "phone")


EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_by_hour(final: DataFrame, path: str) -> DataFrame:
    """Write the table as JSON Lines under ``p_dt=<date>/p_hh=<hour>`` folders and read it back.

    The folders are written under another name and renamed together when all are
    complete. Load times keep their microseconds, and the folder values are read
    back as text, so '08' stays '08'.
    """
    spark = final.sparkSession
    unfinished = f"{path.rstrip('/')}.unfinished"
    final.write.mode("errorifexists").partitionBy("p_dt", "p_hh").option(
        "timestampFormat", EXPORT_TIME_FORMAT
    ).json(unfinished)
    publish_folder(spark, unfinished, path)
    schema = "traceId string, clientIp string, time string, path string, method string, request string, " \
             "response string, statusCode string, elapsedTimeMillis int, etl_cre_dtm timestamp, p_dt string, p_hh string"
    return spark.read.schema(schema).option("timestampFormat", EXPORT_TIME_FORMAT).json(path)


def export_log_table_by_hour(spark, tables_dir):
    return export_by_hour(final_log_table(spark, tables_dir), new_staging_path(spark, "log-export"))


def hourly_volume_forecast(spark, tables_dir):
    """Records per hour folder of 2024-01-24 forecast from 2024-01-21..23."""
    from ledgerline.plans.forecast import hourly_volume_forecast as forecast

    return forecast(feed_records(spark, tables_dir), ["2024-01-21", "2024-01-22", "2024-01-23"], "2024-01-24")
