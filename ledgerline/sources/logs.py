"""Readers for HTTP request logs delivered as JSON Lines in hourly folders.

Logs arrive under ``<root>/<yyyy-MM-dd>/<hh>/log-*.json``. The same records can
also be landed as a line table (one row per physical line with its folder, file
name and line number); both shapes go through :func:`parse_log_records`, so the
lenient reader rules are defined once:

* blank and white-space-only lines give no record;
* each of the nine fields is filled only from the key of exactly that name
  (case matters), other keys are ignored, a missing key or JSON ``null`` gives
  null;
* a number, boolean, object or array in a text field is kept as its JSON text;
* ``elapsedTimeMillis`` is kept only when it is a JSON integer within 32 bits;
* a line that is not exactly one valid JSON object (see
  :mod:`ledgerline.functions.json_text`) gives a record of nine nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ledgerline.functions.json_text import is_json_object

# The nine fields of a log record, in stored order, with the reader's types.
LOG_FIELDS = [
    "traceId",
    "clientIp",
    "time",
    "path",
    "method",
    "request",
    "response",
    "statusCode",
    "elapsedTimeMillis",
]

LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LOG_FIELDS[:-1]]
    + [T.StructField("elapsedTimeMillis", T.IntegerType(), True)]
)

# Files the hourly scan reads: log-*.json, case mattering.
LOG_FILE_GLOB = "log-*.json"
LOG_FILE_PATTERN = r"^log-.*\.json$"

# Event time text as delivered: yyyy-MM-dd'T'HH:mm:ss.SSSSSS, no zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"

# Columns of a landed line table.
LINE_COLUMNS = ["dt", "hh", "file_name", "line_no", "line"]


def normalize_hour(hh: int | str) -> str:
    """Validate an hour (0..23, as number or text) and write it as two digits."""
    text = str(hh).strip()
    if not re.fullmatch(r"\d{1,2}", text) or not 0 <= int(text) <= 23:
        raise ValueError(f"hour must be 0..23, got {hh!r}")
    return f"{int(text):02d}"


def normalize_date(dt: str) -> str:
    """Validate a batch date written yyyy-MM-dd."""
    import datetime as _dt

    return _dt.date.fromisoformat(str(dt)).isoformat()


def is_blank(line: Column) -> Column:
    """True for empty and white-space-only lines."""
    return F.regexp_like(F.coalesce(line, F.lit("")), F.lit(r"^\s*$"))


def is_log_file(file_name: Column) -> Column:
    """True for file names the hourly scan reads (log-*.json, case mattering)."""
    return F.regexp_like(file_name, F.lit(LOG_FILE_PATTERN))


def parse_log_records(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                      more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse a frame of JSON Lines text into the nine log fields.

    Blank lines are dropped. ``keep`` names columns of ``lines`` carried in
    front of the nine fields (for example dt, hh, file_name, line_no), and ``more_fields``
    further text fields that follow them. Each line is parsed once, however the records
    are filtered afterwards.
    """
    keep = keep or []
    schema = T.StructType(LOG_SCHEMA.fields + [T.StructField(name, T.StringType()) for name in more_fields])
    line = F.col(line_col)
    # The check guards the text, not the parsed struct: Spark would repeat the parse for every field of a CASE.
    parsed = F.from_json(F.when(is_json_object(line), line), schema, {"mode": "PERMISSIVE"})
    # An unreadable line gives a record of nulls. Spark cannot move filters on the fields below inline, which would repeat the parse.
    record = F.coalesce(parsed, F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    return lines.where(~is_blank(line)).select(*keep, F.inline(F.array(record)))


def _folder_and_name(parts: Column) -> list[Column]:
    """dt, hh and file_name from the parts of a path."""
    return [F.element_at(parts, i).alias(name) for i, name in ((-3, "dt"), (-2, "hh"), (-1, "file_name"))]


def read_log_lines(spark: SparkSession, paths: str | list[str], numbered: bool = False) -> DataFrame:
    """Read log files as raw lines with dt, hh and file_name taken from each path.

    Lines are split on ``\\n`` only, so a stray carriage return stays inside its
    line. Paths are files, folders or globs shaped ``.../<dt>/<hh>/<file>``. With
    ``numbered`` each line also carries its 1-based line_no: files are still read in
    blocks by many tasks, and a line's number is its place in the block after the
    lines of the file's earlier blocks. Without, it carries the ``length`` of its file.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    parts = F.split(F.col("_path"), "/")
    names = _folder_and_name(parts)
    line = F.col("value").alias("line")
    if not numbered:
        size = F.col("_metadata.file_size").alias("length")
        return raw.select(F.col("_metadata.file_path").alias("_path"), size, "value").select(*names, "length", line)
    placed = raw.select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), "value",
    )
    blocks = placed.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no")
    return placed.join(blocks, ["_path", "_block"]).select(*names, line_no, line)


def hour_glob(root: str, dt: str, hh: int | str) -> str:
    """Glob of the files one hourly batch reads."""
    return f"{root.rstrip('/')}/{normalize_date(dt)}/{normalize_hour(hh)}/{LOG_FILE_GLOB}"


def read_hour(spark: SparkSession, root: str, dt: str, hh: int | str) -> DataFrame:
    """Read exactly the log-*.json files of one date and hour folder.

    Raises :class:`FileNotFoundError` when no file of the folder matches, so a
    missing delivery fails the load instead of merging nothing.
    """
    glob = hour_glob(root, dt, hh)
    try:
        lines = spark.read.option("lineSep", "\n").text(glob)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no log files match {glob}") from exc
    return parse_log_records(lines, "value")


class LogFeed:
    """Where hourly log batches come from.

    Either a folder tree of delivered files (``root``) or a landed line table
    (``lines`` with columns dt, hh, file_name, line_no, line). The ingest jobs
    only call :meth:`hour`, so both shapes load identically.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, lines: DataFrame | None = None):
        if (root is None) == (lines is None):
            raise ValueError("give exactly one of root or lines")
        self.spark = spark
        self.root = root
        self.lines = lines

    def hour_lines(self, dt: str, hh: int | str, check: bool = True) -> DataFrame:
        """Raw lines of the hour's log-*.json files (dt, hh, file_name, line).

        With ``check`` false a landed line table is not probed for files, for
        callers that count the lines themselves.
        """
        dt, hh = normalize_date(dt), normalize_hour(hh)
        if self.root is not None:
            glob = hour_glob(self.root, dt, hh)
            try:
                return read_log_lines(self.spark, glob)
            except AnalysisException as exc:
                raise FileNotFoundError(f"no log files match {glob}") from exc
        picked = self.lines.where(
            (F.col("dt") == dt) & (F.col("hh") == hh) & is_log_file(F.col("file_name"))
        )
        if check and picked.select("file_name").limit(1).count() == 0:
            raise FileNotFoundError(f"no log-*.json file in folder {dt}/{hh}")
        return picked

    def lines_of_hours(self, hours: list[tuple[str, str]]) -> DataFrame:
        """Raw lines of the log-*.json files of many (date, hour) folders, read at once.

        Folders without such a file are passed over; when no folder has one, a folder tree
        raises :class:`FileNotFoundError`.
        """
        folders = sorted({f"{normalize_date(dt)}/{normalize_hour(hh)}" for dt, hh in hours})
        if self.root is None:
            return self.all_lines().where(F.concat_ws("/", "dt", "hh").isin(folders))
        glob = f"{self.root.rstrip('/')}/{{{','.join(folders)}}}/{LOG_FILE_GLOB}"
        try:
            return read_log_lines(self.spark, glob)
        except AnalysisException as exc:
            raise FileNotFoundError(f"no log files match {glob}") from exc

    def hour(self, dt: str, hh: int | str) -> DataFrame:
        """Records of one hour folder under the fixed log schema."""
        return parse_log_records(self.hour_lines(dt, hh))

    def files(self) -> DataFrame:
        """Every log-*.json file of the feed: dt, hh, file_name and length, null for a landed line table."""
        if self.root is None:
            named = self.all_lines().select("dt", "hh", "file_name").distinct()
            return named.withColumn("length", F.lit(None).cast("long"))
        # only the listing is read, not the files
        listed = self.spark.read.format("binaryFile").load(f"{self.root.rstrip('/')}/*/*/{LOG_FILE_GLOB}")
        return listed.select(*_folder_and_name(F.split("path", "/")), "length")

    def lines_of(self, files: DataFrame) -> DataFrame:
        """The raw lines of these files of the feed, and of no others."""
        if self.root is None:
            names = files.select("dt", "hh", "file_name")
            return self.all_lines().join(names, names.columns, "left_semi")
        paths = [f"{self.root.rstrip('/')}/{r.dt}/{r.hh}/{r.file_name}" for r in files.collect()]
        return read_log_lines(self.spark, paths)

    def all_lines(self, numbered: bool = False) -> DataFrame:
        """Every raw line of every log-*.json file of the feed; files give line_no only when ``numbered``."""
        if self.root is not None:
            return read_log_lines(self.spark, f"{self.root.rstrip('/')}/*/*/{LOG_FILE_GLOB}", numbered)
        return self.lines.where(is_log_file(F.col("file_name")))

    def all_records(self, keep: tuple[str, ...] = ("dt", "hh")) -> DataFrame:
        """Records of all hour folders, with the folder columns in front."""
        return parse_log_records(self.all_lines("line_no" in keep), keep=list(keep))


def hour_of(moment: Column) -> Column:
    """The start of a timestamp_ntz's hour, without passing through the session's time zone."""
    seconds = F.date_part(F.lit("SECOND"), moment)
    return moment - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(moment), seconds)


def event_time(time: Column) -> Column:
    """Event time as timestamp_ntz when the text has the exact delivered form, else null.

    The pattern check pins the form; the cast rejects impossible dates such
    as February 30th. No zone is applied.
    """
    ok = F.regexp_like(F.coalesce(time, F.lit("")), F.lit(EVENT_TIME_PATTERN))
    return F.when(ok, time.try_cast("timestamp_ntz"))
