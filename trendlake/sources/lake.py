"""The Parquet lake: rows partitioned by local date, category and batch.

`batch_id` is a third partition column so that rewriting one batch with
dynamic partition overwrite replaces that batch alone and never the day's
earlier snapshots of the same category. By default a batch is one local
clock hour of snapshots (`batch_id` = `HH`), so any ingest that writes whole
hours can be replayed, and a snapshot superseded by a later landing is
replaced when its hour is written again.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import schemas

PARTITIONS = ("date", "category", "batch_id")


def hour_batch() -> Column:
    """The default batch of a lake row: the local clock hour of its snapshot."""
    return F.lpad(F.col("hour").cast("string"), 2, "0")


def write_lake(rows: DataFrame, root: str, batch_id: str | Column | None = None) -> None:
    """Write lake rows under `root`, replacing the batches written and nothing else.

    `batch_id` is a literal, a column, or None for the hour of each snapshot. A batch is
    replaced in full: a category, or with a literal id a date, that it no longer has is emptied.
    """
    if isinstance(batch_id, str):
        _write(rows, root, F.lit(batch_id), lambda changed: lambda part: part[2] == batch_id)
    else:
        _write(rows, root, hour_batch() if batch_id is None else batch_id, _same_batches)


def replace_hours(rows: DataFrame, root: str, hours: Iterable[tuple[dt.date, int]], batches: Iterable[tuple[str, str]] = ()) -> None:
    """Make `rows` all that the lake holds for the given local (date, hour) slots and (date, batch) pairs."""
    slots = {(day.isoformat(), f"{hour:02d}") for day, hour in hours} | set(batches)
    _write(rows, root, hour_batch(), lambda changed: lambda part: (part[0], part[2]) in slots, {day for day, _ in slots})


Part = tuple[str, str, str]  # date, category and batch, as in the names of a partition's folders


def _same_batches(changed: set[Part]):
    """Partitions of the dates and batches that the changed ones belong to."""
    slots = {(day, batch) for day, _, batch in changed}
    return lambda part: (part[0], part[2]) in slots


def _write(rows: DataFrame, root: str, batch: Column, replaced, days: Iterable[str] | None = None) -> None:
    """Write partitions, then empty those that `replaced(changed)` names as well and that got no rows.

    A partition-level overwrite leaves partitions alone that get no rows; their files are the same as before.
    """
    spark = rows.sparkSession
    # Rebalancing on the partition keys keeps each task to few partitions, so
    # files are few and large; adaptive execution splits a hot hour across
    # tasks and merges small ones.
    writer = (
        rows.select(*schemas.LAKE_COLUMNS)
        .withColumn("batch_id", batch)
        .hint("rebalance", "date", "batch_id")
        .write.partitionBy(*PARTITIONS)
    )
    if not lake_exists(spark, root):
        # A new lake has nothing to replace; appending skips the staging of a
        # partition-level overwrite and never deletes what another writer made.
        writer.mode("append").parquet(root)
        return
    before = stored_parts(spark, root, days)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    after = stored_parts(spark, root, days)
    stale = replaced({part for part in after if after[part] != before.get(part)})
    empty = spark.createDataFrame([], rows.select(*schemas.LAKE_COLUMNS).drop("date", "category").schema)
    for part in before:
        if stale(part) and after.get(part) == before[part]:
            empty.write.mode("overwrite").parquet(part_path(root, part))


def part_path(root: str, part: Part) -> str:
    return f"{root.rstrip('/')}/date={part[0]}/category={part[1]}/batch_id={part[2]}"


def stored_parts(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> dict[Part, frozenset[str]]:
    """The partitions of a lake, of the given dates or all, with the names of their files: one listing, no data is read."""
    wanted = "*" if days is None else f"{{{','.join(sorted(days))}}}"
    path, fs = _fs(spark, f"{root.rstrip('/')}/date={wanted}/category=*/batch_id=*/*.parquet")
    found: dict[Part, set[str]] = {}
    for status in fs.globStatus(path):
        day, category, batch, name = status.getPath().toString().rsplit("/", 4)[1:]
        part = tuple(unquote(folder.partition("=")[2]) for folder in (day, category, batch))
        found.setdefault(part, set()).add(name)
    return {part: frozenset(names) for part, names in found.items()}


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def lake_exists(spark: SparkSession, root: str) -> bool:
    """Whether anything has been written under `root`."""
    path, fs = _fs(spark, root)
    return bool(fs.exists(path))


def date_partitions(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The `date=` folders directly under `root`, by date: a listing, no data is read."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("date="):
            found[dt.date.fromisoformat(name[len("date="):])] = status.getPath().toString()
    return found


def read_lake(spark: SparkSession, root: str, with_batch: bool = False) -> DataFrame:
    """All lake rows under `root` with the declared schema; no rows when nothing was written."""
    if not lake_exists(spark, root):
        df = spark.createDataFrame([], schemas.LAKE_STORED)
    else:
        df = spark.read.schema(schemas.LAKE_STORED).option("basePath", root).parquet(root)
    return df if with_batch else df.select(*schemas.LAKE_COLUMNS)


def batches_for_hours(hours) -> Column:
    """A partition predicate keeping hour batches of `hours` and every batch that is not an hour.

    Lake rows of an hour live in that hour's batch unless they were written
    under another batch id, so this prunes hour folders without losing rows.
    """
    wanted = sorted({f"{h:02d}" for h in hours})
    return F.col("batch_id").isin(wanted) | ~is_hour_batch()


def is_hour_batch() -> Column:
    return F.col("batch_id").rlike("^[0-9]{2}$")


def read_day(spark: SparkSession, root: str, day: dt.date, categories: Iterable[str]) -> DataFrame:
    """Lake rows of one local day and the chosen categories, read from those partitions only."""
    return read_lake(spark, root).where(
        (F.col("date") == F.lit(day)) & F.col("category").isin(list(categories))
    )


def drop_index(df: DataFrame) -> DataFrame:
    """Remove the pandas index column `__index_level_0__`; a no-op when it is absent."""
    return df.drop("__index_level_0__")
