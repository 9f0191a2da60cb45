"""Keyed tables kept as the loads that made them, so that a merge writes its batch and nothing else.

A batch becomes one partition of ``<name>_loads``, with its newest row per key, and
``<name>`` is a view of the newest row per key over all loads. The loads are bucketed by
key, so neither the view nor anything that groups or joins by the key shuffles them. Old
loads can be merged into one now and then (:func:`compact`), and while they are not, a
faulty load can be taken out again (:func:`undo_loads`).

Loads have even numbers in the order in which they came. Merged ones get the odd number
after the last of them. While both are there, for instance because a process was lost in
between, they give the same newest rows, so readers never see less or more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import align_to_target, latest_per_key
from ledgerline.operators.tables import set_table_property, table_exists, table_property
from ledgerline.sources.logs import LOG_FIELDS

LOAD = "load_no"
#: Table property with the number of the first load that is not known to be complete.
BEGUN = "ledgerline.begun_load"
#: Loads that may pile up before a merge first makes one of them.
MOST_LOADS = 500


def loads_name(name: str) -> str:
    """The table that holds the loads of ``name``."""
    return f"{name}_loads"


def load_numbers(spark: SparkSession, name: str) -> list[int]:
    """Numbers of the loads that ``name`` is made of."""
    return sorted(int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {loads_name(name)}").collect())


def _columns(spark: SparkSession, name: str) -> list[str]:
    return [c for c in spark.table(loads_name(name)).columns if c != LOAD]


def _quoted(names: Sequence[str]) -> str:
    return ", ".join(f"`{c}`" for c in names)


def newest_rows_sql(
    name: str, columns: Sequence[str], keys: Sequence[str], version: str | None, tie_break: Sequence[str],
    batch_first: bool = True,
) -> str:
    """A query for the newest row per key over the loads of ``name``.

    The greatest ``version`` wins (null loses), then the later load if ``batch_first`` or
    if there is no version, then the greatest of ``tie_break`` in order, nulls lowest.
    """
    order = [version] if version else []
    order += [LOAD] if batch_first or not version else []
    order = list(dict.fromkeys([*order, *(c for c in tie_break if c in columns), LOAD]))
    newest = ", ".join(f"`{c}` DESC NULLS LAST" for c in order)
    place = f"row_number() OVER (PARTITION BY {_quoted(keys)} ORDER BY {newest})"
    return f"SELECT {_quoted(columns)} FROM (SELECT *, {place} AS _place FROM {loads_name(name)}) WHERE _place = 1"


def _write_load(rows: DataFrame, name: str, number: int) -> None:
    """Makes ``rows`` a load; it shows once it is complete."""
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {loads_name(name)} PARTITION ({LOAD} = {number}) SELECT * FROM {{rows}}", rows=rows
    )


def _create(first: DataFrame, name: str, keys: Sequence[str], buckets: int | None) -> None:
    spark = first.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in first.schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {loads_name(name)} ({columns}, {LOAD} BIGINT) USING parquet "
        f"PARTITIONED BY ({LOAD}) CLUSTERED BY ({_quoted(keys)}) INTO {buckets} BUCKETS"
    )
    # a first load may hold one key very often, so its tasks are cut by size
    _write_load(first.hint("rebalance", *keys), name, 0)
    if 0 not in load_numbers(spark, name):
        spark.sql(f"ALTER TABLE {loads_name(name)} ADD IF NOT EXISTS PARTITION ({LOAD} = 0)")


def create_or_merge(
    batch: DataFrame,
    name: str,
    keys: Sequence[str] = ("traceId",),
    version: str | None = "etl_cre_dtm",
    tie_break: Sequence[str] = tuple(LOG_FIELDS) + ("p_dt", "p_hh"),
    dedup_first_load: bool = False,
    batch_first: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Load a batch: create the table when it is absent, merge otherwise. Returns the table.

    The first load keeps the batch as delivered (duplicates included) unless
    ``dedup_first_load``; from the second on, the table has one row per key, the newest
    by ``version`` (``None``: the later load wins) and then as :func:`newest_rows_sql`
    says. All null keys are one key. Merging the same batch again changes nothing. An
    ordinary table of that name is copied once, as the first load, and stays as
    ``<name>_before_loads``.
    One process at a time may load into a table.
    """
    spark = batch.sparkSession
    if not (table_exists(spark, loads_name(name)) and load_numbers(spark, name)):
        ordinary = table_exists(spark, name)
        first = spark.table(name) if ordinary else batch
        if ordinary or dedup_first_load:
            first = latest_per_key(first, keys, version, [c for c in tie_break if c in first.columns])
        _create(first, name, keys, buckets)
        if not ordinary:
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {_quoted(batch.columns)} FROM {loads_name(name)}")
            return spark.table(name)
    columns, numbers = _columns(spark, name), load_numbers(spark, name)
    _show_newest(spark, name, newest_rows_sql(name, columns, keys, version, tie_break, batch_first))
    rows = latest_per_key(align_to_target(batch, columns), keys, version, [c for c in tie_break if c in columns])
    _write_load(rows.repartition(_buckets(spark, name), *keys), name, next_load(numbers))
    if len(numbers) >= MOST_LOADS:
        compact(spark, name)
    return spark.table(name)


def _show_newest(spark: SparkSession, name: str, newest: str) -> None:
    """Makes ``name`` a view of the newest rows.

    This comes before a load is added, so that nobody sees it beside the rows that it replaces.
    """
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_loads")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {newest}")


def begin_loads(spark: SparkSession, name: str) -> int:
    """The number of the next load, once loads that a lost process began and did not end are taken out.

    Call :func:`end_loads` when all that belongs to the loads is done.
    """
    begun = table_property(spark, loads_name(name), BEGUN)
    if begun is not None:
        _drop(spark, name, [n for n in load_numbers(spark, name) if n >= int(begun)])
    following = next_load(load_numbers(spark, name))
    set_table_property(spark, loads_name(name), BEGUN, str(following))
    return following


def end_loads(spark: SparkSession, name: str) -> None:
    """Makes the loads since :func:`begin_loads` final."""
    set_table_property(spark, loads_name(name), BEGUN, None)


def merge_many(
    batches: DataFrame, name: str, keys: Sequence[str], version: str | None, tie_break: Sequence[str], batch_first: bool = True
) -> DataFrame:
    """Merge many batches into an existing table in one job, as if they had come one by one.

    Each row names its load in ``load_no``, with numbers as :func:`next_load` gives them.
    """
    spark = batches.sparkSession
    columns = _columns(spark, name)
    _show_newest(spark, name, newest_rows_sql(name, columns, keys, version, tie_break, batch_first))
    rows = align_to_target(batches, [*columns, LOAD])
    rows = latest_per_key(rows, [*keys, LOAD], version, [c for c in tie_break if c in columns])
    rows.repartition(_buckets(spark, name), *keys).write.insertInto(loads_name(name))
    return spark.table(name)


def next_load(numbers: Sequence[int]) -> int:
    """The number of a new load after these."""
    return (max(numbers, default=-2) // 2 + 1) * 2


def _buckets(spark: SparkSession, name: str) -> int:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {loads_name(name)}")
    return int(described.where("col_name = 'Num Buckets'").first()["data_type"])


def _drop(spark: SparkSession, name: str, numbers: Sequence[int]) -> None:
    if numbers:
        parts = ", ".join(f"PARTITION ({LOAD} = {n})" for n in numbers)
        spark.sql(f"ALTER TABLE {loads_name(name)} DROP IF EXISTS {parts}")


def replace_rows(rows: DataFrame, name: str) -> DataFrame:
    """Make ``rows``, which may be computed from ``name``, all that the table is made of.

    ``rows`` has at most one row per key, with versions no lower than before. Readers see
    the new row of each key as soon as it is written; keys that ``rows`` lacks go last.
    """
    spark = rows.sparkSession
    numbers = load_numbers(spark, name)
    merged = numbers[-1] + 1 if numbers[-1] % 2 == 0 else numbers[-1] + 2
    # registers and drops what a process may have left in that place before it was lost
    spark.sql(f"ALTER TABLE {loads_name(name)} ADD IF NOT EXISTS PARTITION ({LOAD} = {merged})")
    _drop(spark, name, [merged])
    aligned = align_to_target(rows, _columns(spark, name))
    spark.sql(f"INSERT INTO {loads_name(name)} PARTITION ({LOAD} = {merged}) SELECT * FROM {{rows}}", rows=aligned)
    _drop(spark, name, numbers)
    return spark.table(name)


def compact(spark: SparkSession, name: str) -> DataFrame:
    """Merge all loads into one that holds the newest row per key. The table's rows stay as they are."""
    return replace_rows(spark.table(name), name)


def undo_loads(spark: SparkSession, name: str, numbers: Sequence[int]) -> DataFrame:
    """Take loads out of the table again; rows that they had replaced come back.

    Raises :class:`ValueError`, and changes nothing, when one of them is not there by
    itself any more because loads were merged.
    """
    there = load_numbers(spark, name)
    merged = max((n for n in there if n % 2), default=-1)
    if lost := [n for n in numbers if n < merged]:
        raise ValueError(f"loads {lost} of {name} have been merged with others")
    _drop(spark, name, [n for n in numbers if n in there])
    return spark.table(name)


def add_columns(spark: SparkSession, name: str, columns: Sequence[str]) -> None:
    """Add text columns, null in all rows so far; the next merge makes them part of the table."""
    there = _columns(spark, name)
    new = ", ".join(f"`{c}` STRING" for c in columns if c not in there)
    if new:
        spark.sql(f"ALTER TABLE {loads_name(name)} ADD COLUMNS ({new})")


def merge_effects(
    spark: SparkSession, name: str, keys: Sequence[str], version: str | None, tie_break: Sequence[str],
    batch_first: bool = True,
) -> DataFrame:
    """What each load did to the table: ``inserted``, ``replaced`` and ``kept`` keys, and ``table_rows`` after it.

    The first load counts as inserted as well. The loads are read once, without a shuffle.
    """
    columns = _columns(spark, name)
    order = ([version] if version else []) + ([LOAD] if batch_first or not version else [])
    order = list(dict.fromkeys([*order, *(c for c in tie_break if c in columns and c not in keys), LOAD]))
    key, rest = _quoted(keys), _quoted(order)
    before = f"OVER (PARTITION BY {key} ORDER BY {LOAD} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return spark.sql(f"""
        WITH candidates AS (SELECT {key}, {LOAD}, max(struct({rest})) AS row FROM {loads_name(name)} GROUP BY {key}, {LOAD}),
        judged AS (SELECT {LOAD}, row, max(row) {before} AS best FROM candidates),
        counted AS (
            SELECT {LOAD}, count_if(best IS NULL) AS inserted, count_if(row > best) AS replaced, count_if(row <= best) AS kept
            FROM judged GROUP BY {LOAD}
        )
        SELECT *, sum(inserted) OVER (ORDER BY {LOAD}) AS table_rows FROM counted
    """)
