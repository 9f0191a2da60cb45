"""Keyed merges: keep the newest whole row per key.

Everything here is a pure DataFrame transform. A merge is a union of the
stored rows and an incoming batch followed by a top-1-per-key window, which
Spark plans as one shuffle on the key with a partial ``WindowGroupLimit`` on
the map side, so a hot key (for example the null key that all unreadable lines
share) is reduced to one row per input partition before it is shuffled.

Order within a key, greatest first: the version column (null loses), then
the side priority (a batch beats the stored table on equal versions), then
the tie-break columns compared in order with nulls lowest. With a total
tie-break the winner never depends on partitioning or file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.logs import LOG_FIELDS

PRIORITY = "_side_priority"


def align_to_target(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Project ``df`` onto ``target_columns``, in that order, by name.

    Extra columns vanish; a missing column raises, so a positional write can
    never shift values into the wrong column.
    """
    missing = [c for c in target_columns if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in target_columns])


def filter_and_drop(df: DataFrame, column: str, value, drop: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly, then drop helper columns."""
    return df.where(F.col(column) == F.lit(value)).drop(*drop)


def newest_first(
    version: str | None,
    tie_break: Sequence[str] = tuple(LOG_FIELDS),
    priority: str | None = None,
) -> list[Column]:
    """Sort order that puts the winning row of a key first."""
    order: list[Column] = []
    if version is not None:
        order.append(F.col(version).desc_nulls_last())
    if priority is not None:
        order.append(F.col(priority).desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in tie_break]
    return order


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    version: str | None,
    tie_break: Sequence[str] = tuple(LOG_FIELDS),
    priority: str | None = None,
    rank_col: str = "rn",
) -> DataFrame:
    """Number each key's rows from 1, newest first. Null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*newest_first(version, tie_break, priority))
    return df.withColumn(rank_col, F.row_number().over(w))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str | None,
    tie_break: Sequence[str] = tuple(LOG_FIELDS),
    priority: str | None = None,
) -> DataFrame:
    """The whole newest row per key (top 1 per group); keys are never dropped."""
    ranked = rank_versions(df, keys, version, tie_break, priority, "_rn")
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def union_sides(stored: DataFrame, batch: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Stored rows then batch rows, matched by name, tagged with a side priority.

    The batch side gets priority 1 and the stored side 0, so on equal versions
    the incoming row wins.
    """
    columns = list(columns or stored.columns)
    return align_to_target(stored, columns).withColumn(PRIORITY, F.lit(0)).unionByName(
        align_to_target(batch, columns).withColumn(PRIORITY, F.lit(1))
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: str | None,
    tie_break: Sequence[str] = tuple(LOG_FIELDS),
    columns: Sequence[str] | None = None,
    batch_first: bool = True,
    keep_side: bool = False,
) -> DataFrame:
    """Merge ``batch`` into ``stored``: one row per key, the winner whole.

    With a ``version`` column the greatest version wins from either side (an
    older incoming row leaves the stored row; null versions lose; on equal
    versions the batch wins unless ``batch_first`` is false). With
    ``version=None`` the batch always wins on key collisions. Keys present on
    one side only are kept; nothing is deleted. All null keys are one key.
    ``keep_side`` keeps the winner's side priority (1 batch, 0 stored).
    """
    columns = list(columns or stored.columns)
    both = union_sides(stored, batch, columns)
    priority = PRIORITY if (batch_first or version is None) else None
    merged = latest_per_key(both, keys, version, tie_break, priority)
    return merged if keep_side else merged.drop(PRIORITY)


def upsert_batch_wins(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                      tie_break: Sequence[str] = tuple(LOG_FIELDS)) -> DataFrame:
    """Merge into a table that stores no version: the incoming batch wins."""
    return upsert(stored, batch, keys, None, tie_break)
