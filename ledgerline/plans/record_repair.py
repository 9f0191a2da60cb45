"""Recovers log fields that the hourly reader loses to wrongly cased names or quoted numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json_text import is_json_object
from ledgerline.operators.tables import drop_stage, save_table, stage
from ledgerline.plans.log_jobs import feed_of, fresh_name
from ledgerline.sources.logs import LOG_FIELDS, parse_log_records

PLACE = ["dt", "hh", "file_name", "line_no"]


def _delivered_value(name: str) -> Column:
    """The text under a field's exact key in ``_entries``, else under the first key that differs in case only."""
    same = F.filter("_entries", lambda e: F.translate(e.key, ascii_uppercase, ascii_lowercase) == name.lower())
    exact = F.filter(same, lambda e: e.key == name)
    return F.coalesce(F.get(exact, F.lit(0)).value, F.get(same, F.lit(0)).value)


def repair_records(lines: DataFrame) -> DataFrame:
    """The nine log fields of every non-blank line, with ``line`` and the names of ``recovered`` fields.

    Values that the reader finds stay as they are. A field that it leaves null takes the
    value of its exact key (a quoted whole number within 32 bits for the elapsed time), and
    if that is missing or null, the value of a key that differs only in the case of A-Z.
    Lines that lack no field are not parsed a second time.
    """
    read = parse_log_records(lines, keep=[*PLACE, "line"])
    lacking = F.exists(F.array(*[F.col(name).isNull() for name in LOG_FIELDS]), lambda missing: missing)
    values = F.from_json(F.when(lacking & is_json_object(F.col("line")), F.col("line")), "map<string,string>")
    entries = F.array_sort(F.filter(F.map_entries(values), lambda e: e.value.isNotNull()))
    found = {name: _delivered_value(name) for name in LOG_FIELDS}
    number = found["elapsedTimeMillis"]
    found["elapsedTimeMillis"] = F.when(F.regexp_like(number, F.lit(r"\A-?[0-9]+\z")), number.try_cast("int"))
    recovered = [F.when(F.col(name).isNull() & F.col(f"_{name}").isNotNull(), F.lit(name)) for name in sorted(LOG_FIELDS)]
    return read.withColumn("_entries", entries).withColumns({f"_{name}": value for name, value in found.items()}).select(
        *PLACE, *[F.coalesce(name, f"_{name}").alias(name) for name in LOG_FIELDS],
        F.array_compact(F.array(*recovered)).alias("recovered"), "line",
    )


def log_record_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that have a trace after repair, saved as a table; other lines go to ``<table>_quarantine``."""
    table = fresh_name("log_repaired")
    staged = stage(repair_records(feed_of(spark, tables_dir).all_lines()), table)
    checked = spark.read.parquet(staged)
    traced = F.coalesce(F.col("traceId") != "", F.lit(False))
    save_table(checked.where(~traced).select(*PLACE, "line"), f"{table}_quarantine")
    repaired = save_table(checked.where(traced).drop("line"), table)
    drop_stage(spark, staged)
    return repaired
