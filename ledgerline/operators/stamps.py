"""Batch metadata stamped on every record of an hourly load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.logs import normalize_date, normalize_hour

# Column names of the current table layout and of the earlier one.
CURRENT_NAMES = ("p_dt", "p_hh")
EARLIER_NAMES = ("etl_cre_dt", "etl_cre_hh")


def stamp_batch(df: DataFrame, day: str, hour: int | str, names: tuple[str, str] = CURRENT_NAMES) -> DataFrame:
    """Add the batch date (yyyy-MM-dd) and hour (two digits) as constant text.

    The stamp comes from the job's arguments, never from the event time, so a
    late record takes the batch it arrived in.
    """
    return df.withColumns({names[0]: F.lit(normalize_date(day)), names[1]: F.lit(normalize_hour(hour))})


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None, name: str = "etl_cre_dtm") -> DataFrame:
    """Give every row of the batch one load timestamp.

    ``at`` pins the value (replays, tests); by default it is the query's start
    time, which Spark evaluates once per query.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)
