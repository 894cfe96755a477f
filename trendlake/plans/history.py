"""The stored history of reports: every clock's rows, replaced clock by clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, LakeConfig
from trendlake.operators import history
from trendlake.operators.snapshots import valid_responses
from trendlake.streaming.stores import read_store, replace_partitions


def store_history(
    responses: DataFrame, root: str, clocks: history.Clocks | None = None, seed: int | None = 42, config: LakeConfig = DEFAULT
) -> None:
    """Compute the reports of all clocks from the first to the last given and store them under `root`.

    `clocks` defaults to those from the first landing to the last. Rows of a clock computed
    before are replaced, those of other clocks stay. Responses that cannot matter to the clocks are not parsed.
    """
    clocks = clocks or history.clock_span(responses, config)
    if clocks is None:
        return
    known = responses.where(history.clock_of(F.col("landed_at"), config) <= F.lit(clocks[1]).cast("timestamp_ntz"))
    rows = history.reports_at_clocks(valid_responses(known), clocks, seed, config)
    # Clocks without any rows are marked, so that a clock whose rows all went is replaced too.
    stored = rows.withColumns({"day": F.to_date("clock"), "at": F.date_format("clock", "HHmm")})
    replace_partitions(stored, root, ["day", "at"])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows of the eight reports with the clock they were computed for."""
    stored = read_store(spark, root, spark.createDataFrame([], history.REPORTS + ", day date, at string").schema)
    return stored.where("report is not null").drop("day", "at")
