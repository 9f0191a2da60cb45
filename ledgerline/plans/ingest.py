"""Hourly log ingest jobs: one hour, a schedule of hours, a backfill, late files, a bucketed table.

Every load reads one hour folder's ``log-*.json`` records under the fixed
schema, stamps them with the batch date, hour and load time, and merges them
keep-the-latest into a keyed catalog table (see :mod:`ledgerline.operators.load_table`).
``<table>_files`` lists the files that each load read, so that a file which arrives
after its hour was loaded can be loaded alone, and a stopped job knows where to go on.

:func:`catch_up` computes the table a whole schedule of loads leaves behind in
one pass. Merging by "greatest (version, load order, tie-break)" is the
maximum under one total order, and a running maximum over a sequence equals
the maximum over all of it, so merging many batches at once gives the same
rows as merging them one by one: one shuffle on the key instead of one load
per hour. Reports that read "the table after all loads" use it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.load_table import (
    LOAD,
    begin_loads,
    create_or_merge,
    end_loads,
    load_numbers,
    merge_effects,
    merge_many,
    undo_loads,
)
from ledgerline.operators.merge import latest_per_key, upsert
from ledgerline.operators.stamps import CURRENT_NAMES, stamp_batch, stamp_load_time
from ledgerline.operators.tables import drop_stage, rewrite_partitions, save_table, stage, table_exists
from ledgerline.sources.logs import LOG_FIELDS, LogFeed, is_blank, normalize_date, normalize_hour, parse_log_records

KEY = ("traceId",)
VERSION = "etl_cre_dtm"
TIE_BREAK = tuple(LOG_FIELDS) + CURRENT_NAMES
STORED_COLUMNS = list(LOG_FIELDS) + list(CURRENT_NAMES) + [VERSION]

#: One row per file that a run read, and one without a file name for the run itself, written last.
FILES_SCHEMA = (
    "run_id long, dt string, hh string, loaded_at timestamp, load_no long, file_name string, length long, records long"
)


def stamped_hour(feed: LogFeed, day: str, hour: int | str, loaded_at: dt.datetime | None = None,
                 names: tuple[str, str] = CURRENT_NAMES, with_load_time: bool = True) -> DataFrame:
    """One hour's records stamped with batch date, hour and (optionally) load time."""
    batch = stamp_batch(feed.hour(day, hour), day, hour, names)
    return stamp_load_time(batch, loaded_at) if with_load_time else batch


def ingest_hour(
    spark: SparkSession,
    feed: LogFeed,
    day: str,
    hour: int | str,
    table: str,
    loaded_at: dt.datetime | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Load one hour folder into ``table``: create it if absent, else merge.

    The merge keeps, per traceId, the whole row with the greatest load time;
    on equal load times the incoming row wins, then the row greatest in the
    nine log fields. Raises :class:`FileNotFoundError` when the folder has no
    log-*.json file; the table is then unchanged. ``transform`` runs on the
    stamped batch before the merge.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    lines = feed.hour_lines(day, hour)
    batch = stamp_load_time(stamp_batch(parse_log_records(lines), day, hour), loaded_at)
    if transform is not None:
        batch = transform(batch)
    merged = create_or_merge(batch, table, KEY, VERSION, TIE_BREAK)
    note_files(spark, table, lines, load_numbers(spark, table)[-1], loaded_at)
    return merged


# ---- files that were loaded ------------------------------------------------------

def note_files(spark: SparkSession, table: str, lines: DataFrame | None, number: int | None,
               loaded_at: dt.datetime, run: tuple[int, str, str] | None = None) -> None:
    """Append the files of ``lines`` to ``<table>_files``, and the ``run`` (id, date, hour) that read them."""
    run_id, day, hour = run or (None, None, None)
    stamps = {"run_id": F.lit(run_id), "loaded_at": F.lit(loaded_at), LOAD: F.lit(number)}
    empty = {c: F.lit(None) for c in ("file_name", "length", "records")}
    files = spark.range(1 if run else 0).select(F.lit(day).alias("dt"), F.lit(hour).alias("hh")).withColumns(empty)
    if lines is not None:
        files = _files_read(lines).unionByName(files)
    _note(files.withColumns(stamps), table)


def _files_read(lines: DataFrame) -> DataFrame:
    """Each file of these lines with its length, where known, and its number of records."""
    length = F.max("length") if "length" in lines.columns else F.lit(None).cast("long")
    records = F.count(F.when(~is_blank(F.col("line")), 1))
    return lines.groupBy("dt", "hh", "file_name").agg(length.alias("length"), records.alias("records"))


def _note(files: DataFrame, table: str) -> None:
    typed = [F.col(name).cast(kind).alias(name) for name, kind in (c.split() for c in FILES_SCHEMA.split(", "))]
    files.select(*typed).coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{table}_files")


def load_late_files(spark: SparkSession, feed: LogFeed, table: str, loaded_at: dt.datetime) -> DataFrame:
    """Load the log-*.json files that no load of ``table`` has read, and only those.

    Folders are stamped in (dt, hh) order with ``loaded_at`` plus one second, two seconds
    and so on, and merged as one load. A file is known by its folder, name and length, so
    one that has grown is loaded again. Without new files nothing changes.
    """
    known = spark.table(f"{table}_files").where("file_name IS NOT NULL").select("dt", "hh", "file_name", "length")
    files = feed.files()
    same = [files[c].eqNullSafe(known[c]) for c in known.columns]
    late = spark.read.parquet(stage(files.join(known, same, "left_anti"), "late-files"))
    folders = [tuple(r) for r in late.select("dt", "hh").distinct().orderBy("dt", "hh").collect()]
    if not folders:
        return spark.table(table)
    times = [(*folder, loaded_at + dt.timedelta(seconds=n)) for n, folder in enumerate(folders, 1)]
    stamps = spark.createDataFrame(times, f"dt string, hh string, {VERSION} timestamp")
    lines = feed.lines_of(late)
    batch = parse_log_records(lines, keep=["dt", "hh"]).join(F.broadcast(stamps), ["dt", "hh"])
    merged = create_or_merge(batch.withColumnsRenamed({"dt": "p_dt", "hh": "p_hh"}), table, KEY, VERSION, TIE_BREAK)
    note_files(spark, table, lines, load_numbers(spark, table)[-1], loaded_at)
    return merged


# ---- schedules -------------------------------------------------------------------

def waiting_runs(spark: SparkSession, schedule: DataFrame, table: str) -> list[Row]:
    """The scheduled runs that ``<table>_files`` does not have as done, in order."""
    runs = schedule.select("run_id", "base_dt", "p_hh", "loaded_at")
    if table_exists(spark, f"{table}_files"):
        runs = runs.join(spark.table(f"{table}_files").where("file_name IS NULL"), "run_id", "left_anti")
    return runs.orderBy("run_id").collect()


def run_schedule(spark: SparkSession, feed: LogFeed, schedule: DataFrame, table: str,
                 load: Callable[[DataFrame], int | None],
                 parse: Callable[[DataFrame], DataFrame] = parse_log_records,
                 noted: Callable[[], None] = lambda: None) -> None:
    """Give each scheduled hour's stamped records to ``load`` in ``run_id`` order, those already done left out.

    ``schedule`` is a control table with run_id, base_dt, p_hh and loaded_at, one row per
    run. ``load`` returns the number of the load that it made, if any, and ``noted`` is
    called when the run is written down. A run counts as done once
    ``<table>_files`` has its row, so a job that was stopped goes on with the first
    unfinished run; repeating a load that was merged already changes nothing. Runs whose
    folder has no log-*.json file change nothing.
    """
    for run in waiting_runs(spark, schedule, table):
        day, hour, number = normalize_date(run["base_dt"]), normalize_hour(run["p_hh"]), None
        try:
            lines = feed.hour_lines(day, hour, check=False)
            number = load(stamp_load_time(stamp_batch(parse(lines), day, hour), run["loaded_at"]))
        except FileNotFoundError:
            lines = None
        note_files(spark, table, lines, number, run["loaded_at"], (run["run_id"], day, hour))
        noted()


def replay_schedule(
    spark: SparkSession,
    feed: LogFeed,
    schedule: DataFrame,
    table: str,
    initial: DataFrame | None = None,
    version: str = VERSION,
    tie_break: Sequence[str] = TIE_BREAK,
    batch_first: bool = True,
    parse: Callable[[DataFrame], DataFrame] = parse_log_records,
) -> DataFrame:
    """Run every scheduled hourly load in ``run_id`` order; return the final table.

    Each run writes its own records only. ``initial`` seeds the table when it does not
    exist yet. See :func:`run_schedule` for restarts and :func:`audit_runs` for what each
    run did.
    """
    merge = lambda rows: create_or_merge(rows, table, KEY, version, tie_break, batch_first=batch_first)
    if not table_exists(spark, table):
        if initial is None:
            raise ValueError(f"table {table} does not exist and no initial rows were given")
        merge(initial)

    def load(batch: DataFrame) -> int | None:
        number = begin_loads(spark, table)
        merge(batch)
        return number if number in load_numbers(spark, table) else None

    run_schedule(spark, feed, schedule, table, load, parse, lambda: end_loads(spark, table))
    return spark.table(table)


def load_schedule(
    spark: SparkSession,
    feed: LogFeed,
    schedule: DataFrame,
    table: str,
    initial: DataFrame | None = None,
    version: str = VERSION,
    tie_break: Sequence[str] = TIE_BREAK,
    batch_first: bool = True,
    more_fields: tuple[str, ...] = (),
) -> DataFrame:
    """All scheduled loads that are not done yet, as :func:`replay_schedule` makes them, but in one job.

    Every run stays a load of its own, so it can be audited and undone. ``more_fields``
    are further text fields of the records, for a table that has such columns. Each folder
    is read and parsed once, however many runs load it.
    """
    if not table_exists(spark, table):
        if initial is None:
            raise ValueError(f"table {table} does not exist and no initial rows were given")
        create_or_merge(initial, table, KEY, version, tie_break, batch_first=batch_first)
    first, waiting = begin_loads(spark, table), waiting_runs(spark, schedule, table)
    runs = _run_frame(spark, waiting, [first + 2 * n for n in range(len(waiting))])
    lines = feed.all_lines()
    records = parse_log_records(lines, keep=["dt", "hh"], more_fields=more_fields).join(runs, ["dt", "hh"])
    merged = merge_many(
        records.withColumnsRenamed({"dt": "p_dt", "hh": "p_hh"}), table, KEY, version, tie_break, batch_first
    )
    _note_runs(lines, runs, table)
    end_loads(spark, table)
    return merged


def _run_frame(spark: SparkSession, runs: Sequence[Row], numbers: Sequence[int | None]) -> DataFrame:
    """Scheduled runs with their folder, load time and number of the load, to be joined to records."""
    rows = [(r[0], normalize_date(r[1]), normalize_hour(r[2]), r[3], n) for r, n in zip(runs, numbers, strict=True)]
    return F.broadcast(spark.createDataFrame(rows, f"run_id long, dt string, hh string, {VERSION} timestamp, {LOAD} long"))


def _note_runs(lines: DataFrame | None, runs: DataFrame, table: str) -> None:
    """Write all ``runs`` down as done, each with those files of ``lines`` that it read."""
    empty = {c: F.lit(None) for c in ("file_name", "length", "records")}
    noted = runs.withColumnRenamed(VERSION, "loaded_at").withColumns(empty)
    if lines is not None:
        files = _files_read(lines).join(runs, ["dt", "hh"]).withColumnRenamed(VERSION, "loaded_at")
        noted = files.unionByName(noted)
    _note(noted, table)


def audit_runs(spark: SparkSession, table: str, version: str = VERSION, tie_break: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Per scheduled run: records read, keys inserted, replaced and kept, and the table's rows after it.

    Needs the loads as they came, so call it before they are merged with others.
    """
    noted = spark.table(f"{table}_files")
    runs = noted.where("file_name IS NULL").select("run_id", F.col("dt").alias("base_dt"), F.col("hh").alias("p_hh"), LOAD)
    read = noted.where("file_name IS NOT NULL").groupBy("run_id").agg(F.sum("records").alias("batch_rows"))
    effects = merge_effects(spark, table, KEY, version, tie_break)
    status = F.when(F.col("batch_rows").isNull(), "no_files").otherwise("ok")
    audit = runs.join(read, "run_id", "left").withColumn("status", status).join(effects, LOAD, "full")
    so_far = Window.orderBy(F.asc_nulls_first("run_id")).rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("batch_rows", "inserted", "replaced", "kept")]
    total = F.sum(F.coalesce("inserted", F.lit(0))).over(so_far).alias("table_rows")
    return audit.select("run_id", "base_dt", "p_hh", "status", *counts, total).where("run_id IS NOT NULL")


def undo_runs(spark: SparkSession, table: str, run_ids: Sequence[int]) -> DataFrame:
    """The table as if these scheduled runs had never been; rows that they replaced come back."""
    runs = spark.table(f"{table}_files").where(F.col("run_id").isin(*run_ids) & F.col(LOAD).isNotNull())
    return undo_loads(spark, table, [r[0] for r in runs.select(LOAD).distinct().collect()])


def backfill_day(
    spark: SparkSession,
    feed: LogFeed,
    day: str,
    table: str,
    loaded_at: dt.datetime,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Load hours 00..23 of ``day`` in order; hour h is stamped ``loaded_at`` + h seconds.

    Hours without a log-*.json file are skipped, and :func:`audit_runs` reports them as
    'no_files'; a restart resumes at the first hour not done.
    """
    day = normalize_date(day)
    rows = [(h + 1, day, f"{h:02d}", loaded_at + dt.timedelta(seconds=h)) for h in range(24)]
    schedule = spark.createDataFrame(rows, "run_id long, base_dt string, p_hh string, loaded_at timestamp")
    return load_schedule(spark, feed, schedule, table, initial)


def key_bucket(n_buckets: int, key: str = "traceId") -> Callable[[DataFrame], DataFrame]:
    """Adds ``bucket`` = a hash of the key modulo ``n_buckets``; null keys share one bucket."""

    def add(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int"))

    return add


def replay_bucketed(spark: SparkSession, feed: LogFeed, schedule: DataFrame, table: str,
                    initial: DataFrame, n_buckets: int = 64) -> DataFrame:
    """Replay into a table partitioned by key bucket, rewriting only touched buckets.

    Each key lives in exactly one bucket, so replacing a bucket with the
    merge of its stored rows and the batch rows hashed to it leaves no stale
    row anywhere. The seed is deduplicated per key when the layout is built.

    All runs that wait are merged together. A bucket that several of them touch is written
    once, with the rows that their merges in ``run_id`` order leave, so the work grows with
    the records and not with the table times the runs. A job that was stopped takes up
    its runs again; merging them twice changes nothing.
    """
    add_bucket = key_bucket(n_buckets)
    if not table_exists(spark, table):
        seed = add_bucket(latest_per_key(initial, KEY, VERSION, TIE_BREAK))
        save_table(seed.hint("rebalance", "bucket"), table, partition_by=["bucket"])
    waiting = waiting_runs(spark, schedule, table)
    if not waiting:
        return spark.table(table)
    runs = _run_frame(spark, waiting, [None] * len(waiting))
    try:
        lines = feed.lines_of_hours([(r["base_dt"], r["p_hh"]) for r in waiting])
    except FileNotFoundError:
        lines = None
    if lines is not None:
        records = parse_log_records(lines, keep=["dt", "hh"]).join(runs, ["dt", "hh"])
        staged = stage(add_bucket(records.withColumnsRenamed({"dt": "p_dt", "hh": "p_hh"})), "bucketed-loads")
        batch = spark.read.parquet(staged)
        touched = [r[0] for r in batch.select("bucket").distinct().collect()]
        if touched:
            stored = spark.table(table).where(F.col("bucket").isin(touched)).withColumn("run_id", F.lit(None).cast("long"))
            # of equal load times the later run wins, as a batch wins over the rows stored before it
            merged = upsert(stored, batch, KEY, VERSION, ("run_id", *TIE_BREAK))
            rewrite_partitions(merged, table, "bucket", touched)
        drop_stage(spark, staged)
    _note_runs(lines, runs, table)
    return spark.table(table)


def scheduled_batches(records: DataFrame, schedule: DataFrame) -> DataFrame:
    """All scheduled loads' stamped records at once, each tagged with its run_id.

    ``records`` carries dt and hh of its folder. A folder scheduled twice
    appears once per run, with that run's load time.
    """
    runs = schedule.select(
        F.col("run_id").alias("_run"),
        F.col("base_dt").alias("dt"),
        F.col("p_hh").alias("hh"),
        F.col("loaded_at").alias(VERSION),
    )
    return records.join(runs, ["dt", "hh"]).select(
        *LOG_FIELDS, F.col("dt").alias("p_dt"), F.col("hh").alias("p_hh"), VERSION, "_run"
    )


def catch_up(stored: DataFrame, records: DataFrame, schedule: DataFrame,
             event_time_version: bool = False) -> DataFrame:
    """The table a whole schedule of loads leaves, computed in one merge.

    By default the winner per traceId has the greatest load time, then the
    latest run (a batch beats what is already stored), then the greatest nine
    log fields. With ``event_time_version`` the greatest event time text wins,
    then the later load time, then the nine log fields. Runs whose folder has
    no file contribute nothing.
    """
    both = stored.select(*STORED_COLUMNS).withColumn("_run", F.lit(0).cast("long")).unionByName(
        scheduled_batches(records, schedule)
    )
    if event_time_version:
        return latest_per_key(both, KEY, "time", (VERSION,) + TIE_BREAK).drop("_run")
    return latest_per_key(both, KEY, VERSION, TIE_BREAK, "_run").drop("_run")


def version_history(stored: DataFrame, records: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every version each traceId's table row took across the schedule.

    A candidate (the stored winner, or a run's best batch row for the key)
    starts a new version when it beats every earlier candidate of the key.
    valid_to is the next version's load time; the current version has none.
    """
    seed = latest_per_key(stored.select(*STORED_COLUMNS), KEY, VERSION, TIE_BREAK).withColumn(
        "_run", F.lit(0).cast("long")
    )
    batches = latest_per_key(scheduled_batches(records, schedule), KEY + ("_run",), None, TIE_BREAK)
    cands = seed.unionByName(batches)
    order_key = F.struct(F.col(VERSION), F.col("_run"), *[F.col(c) for c in TIE_BREAK])
    by_run = Window.partitionBy(*KEY).orderBy("_run")
    best_before = F.max(order_key).over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    versions = cands.withColumn("_beats", best_before.isNull() | (order_key > best_before)).where("_beats")
    by_version = Window.partitionBy(*KEY).orderBy("_run")
    return versions.select(
        *STORED_COLUMNS,
        F.lead(VERSION).over(by_version).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
