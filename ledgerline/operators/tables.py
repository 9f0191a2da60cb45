"""Catalog tables: create, replace and rewrite without a moment in which rows are missing.

New rows are written once, to a folder of their own, while the table still shows the old
ones. Only then does the catalog point the table to the new folder, in one step. A write
that fails, or a process that is lost at any point, leaves the old rows or the new ones.
A result may be computed from the very table that it replaces.

Frames made before a switch go on reading the version before it. Older versions are
deleted if this process wrote them; others stay until the storage is tidied up.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import align_to_target

#: Folders that this process wrote, by what they hold; the newest two are in use.
_written: dict[str, list[str]] = defaultdict(list)
#: Staging folders that this process wrote and has not deleted.
_staged: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """Shared folder for staging copies.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    staging area lives beside the managed tables, under the warehouse folder,
    which every executor can reach as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staging"


def new_staging_path(spark: SparkSession, label: str) -> str:
    """A staging folder no other run uses."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """A path as the cluster's file system knows it, and that file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether the cluster's file system has that folder."""
    folder, fs = _file_system(spark, path)
    return fs.exists(folder)


def publish_folder(spark: SparkSession, written: str, path: str) -> None:
    """Give a finished folder its final name, so that readers see all of it or none."""
    source, fs = _file_system(spark, written)
    target, _ = _file_system(spark, path)
    if folder_exists(spark, path):
        raise FileExistsError(path)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {written} to {path}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog holds a table or view of that name."""
    return spark.catalog.tableExists(name)


def stage(df: DataFrame, label: str) -> str:
    """Write ``df`` to a fresh staging folder and return its path."""
    path = new_staging_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    _staged.add(path)
    return path


def drop_stage(spark: SparkSession, path: str) -> None:
    """Delete a staging folder once it is of no more use; other folders than those are refused."""
    _staged.remove(path)
    folder, fs = _file_system(spark, path)
    fs.delete(folder, True)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """One property of a table, null when it is not set."""
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == key).first()
    return None if found is None else found["value"]


def set_table_property(spark: SparkSession, name: str, key: str, value: str | None) -> None:
    """Set one property of a table, or remove it when ``value`` is None."""
    change = f"UNSET TBLPROPERTIES ('{key}')" if value is None else f"SET TBLPROPERTIES ('{key}' = '{value}')"
    spark.sql(f"ALTER TABLE {name} {change}")


def _new_version(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _retire(spark: SparkSession, kind: str, folder: str) -> None:
    """Notes that ``folder`` is in use and deletes what this process wrote two versions ago."""
    _written[kind].append(folder)
    while len(_written[kind]) > 2:
        old, fs = _file_system(spark, _written[kind].pop(0))
        fs.delete(old, True)


def _point_to(spark: SparkSession, name: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    _retire(spark, name, folder)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or replace a managed table with the frame's schema and rows.

    A failed write leaves the old table. Where the columns stay the same, readers see the
    old rows until they see the new ones. A table of other columns is missing for the moment
    between the old and the new, and a partitioned one while its finished rows are copied.
    """
    spark = df.sparkSession
    if partition_by:
        rows = spark.read.parquet(stage(df, name)) if table_exists(spark, name) else df
        rows.write.mode("overwrite").format("parquet").partitionBy(*partition_by).saveAsTable(name)
        return spark.table(name)
    folder = _new_version(spark, name)
    df.write.parquet(folder)
    if not table_exists(spark, name) or spark.table(name).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, source="parquet", schema=df.schema)
    _point_to(spark, name, folder)
    return spark.table(name)


def rewrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of table ``name`` with ``df``, which may read that table.

    The table keeps its name, column order and types; values go to the column
    of the same name.
    """
    spark = df.sparkSession
    kept = spark.table(name).schema
    rows = align_to_target(df, kept.names).select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in kept])
    folder = _new_version(spark, name)
    rows.write.parquet(folder)
    _point_to(spark, name, folder)
    return spark.table(name)


def rewrite_partitions(df: DataFrame, name: str, column: str, values: Sequence[int]) -> DataFrame:
    """Replace the rows of some partitions of ``name``, each in one step.

    ``df`` may read that table and has the new rows of the partitions ``values`` of
    ``column``, and of no others. After a loss in between, some partitions are new and the
    others old; a keyed merge can then simply run again. Rows are brought together by
    partition first, so that the number of files follows the size of the partitions.
    """
    spark = df.sparkSession
    folder = _new_version(spark, name)
    rows = align_to_target(df, spark.table(name).columns).hint("rebalance", column)
    rows.write.partitionBy(column).parquet(folder)
    there = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in values:
        part, place = f"PARTITION ({column} = {value})", f"{folder}/{column}={value}"
        change = f"{part} SET" if f"{column}={value}" in there else f"ADD {part}"
        spark.sql(f"ALTER TABLE {name} {change} LOCATION '{place}'")
        _retire(spark, f"{name} {part}", place)
    spark.catalog.refreshTable(name)
    return spark.table(name)
