"""Publishing report tables, each replaced in full on every write."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def _addressed(name: str, options: Mapping[str, str] | None) -> tuple[dict[str, str], bool]:
    """The options with `{table}` replaced by the table's name, and whether any of them held it."""
    given = dict(options or {})
    filled = {key: value.replace("{table}", name) for key, value in given.items()}
    return filled, filled != given


def publish(
    df: DataFrame,
    name: str,
    root: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace table `name` with the rows of `df`.

    With `root`, the table is the folder `root/name` in format `fmt`. Without
    it, an option that holds `{table}` addresses the table, as warehouse
    connectors want it: `{"table": "trends.{table}"}` or `{"dbtable": "{table}"}`.
    Without either it is a catalog table. An empty report still replaces the
    table, leaving it empty.
    """
    options, addressed = _addressed(name, options)
    writer = df.write.format(fmt).mode("overwrite").options(**options)
    if root is not None:
        writer.save(f"{root.rstrip('/')}/{name}")
    elif addressed:
        writer.save()
    else:
        writer.saveAsTable(name)


def read_published(
    spark: SparkSession,
    name: str,
    root: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of a published table as they are stored now; the arguments are those of `publish`."""
    options, addressed = _addressed(name, options)
    reader = spark.read.format(fmt).options(**options)
    if root is not None:
        return reader.load(f"{root.rstrip('/')}/{name}")
    return reader.load() if addressed else spark.table(name)
