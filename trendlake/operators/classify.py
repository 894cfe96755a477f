"""Categories of observations relative to their snapshot's median volume.

hashtags: the name starts with '#'. emerging_trends: not a hashtag and no
volume. trending: not a hashtag, with a volume; it is split again into
top_trending (volume at or above the snapshot's exact median) and
low_trending (strictly below). The median is taken over the snapshot's
trending rows, repeated names included, averaging the two middle values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import EMERGING, HASHTAGS, LOW, TOP, TRENDING
from trendlake.functions.names import is_hashtag
from trendlake.operators.snapshots import flatten

OBSERVATION = ["place_id", "as_of", "pos", "name", "tweet_volume"]


def trending_volumes(trends: Column) -> Column:
    """Sorted volumes of a trends list's non-hashtag elements that have one."""
    kept = F.filter(trends, lambda t: t.getField("tweet_volume").isNotNull() & ~is_hashtag(t.getField("name")))
    return F.array_sort(F.transform(kept, lambda t: t.getField("tweet_volume")))


def array_median(sorted_values: Column) -> Column:
    """Exact median of a sorted array, averaging the two middle values; null when empty."""
    n = F.size(sorted_values)
    low = F.element_at(sorted_values, F.floor((n - 1) / 2).cast("int") + 1).cast("double")
    high = F.element_at(sorted_values, F.floor(n / 2).cast("int") + 1).cast("double")
    return F.when(n > 0, (low + high) / 2.0)


def observations(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened observations of counted snapshots, each carrying its snapshot's median.

    The median is computed from the snapshot's own list before exploding, so
    no window or extra shuffle is needed.
    """
    with_median = snapshots.withColumn("median_volume", array_median(trending_volumes(F.col("trends"))))
    return flatten(with_median, keep=keep + ("median_volume",))


def with_median(obs: DataFrame, snapshot: tuple[str, ...] = ("place_id", "as_of")) -> DataFrame:
    """Add each row's snapshot median when the rows do not carry it already."""
    if "median_volume" in obs.columns:
        return obs
    trending_volume = F.when(~is_hashtag(F.col("name")), F.col("tweet_volume"))
    return obs.withColumn("median_volume", F.median(trending_volume).over(Window.partitionBy(*snapshot)))


def is_emerging(name: Column, volume: Column) -> Column:
    return volume.isNull() & ~is_hashtag(name)


def is_trending(name: Column, volume: Column) -> Column:
    return volume.isNotNull() & ~is_hashtag(name)


def emerging(obs: DataFrame) -> DataFrame:
    """Observations that are not hashtags and have no volume."""
    return obs.where(is_emerging(F.col("name"), F.col("tweet_volume")))


def trending(obs: DataFrame) -> DataFrame:
    """Observations that are not hashtags and have a volume."""
    return obs.where(is_trending(F.col("name"), F.col("tweet_volume")))


def hashtags(obs: DataFrame) -> DataFrame:
    """Observations whose first character is '#', with or without a volume."""
    return obs.where(is_hashtag(F.col("name")))


def top_trending(obs: DataFrame) -> DataFrame:
    """Trending observations at or above their snapshot's median volume."""
    return trending(with_median(obs)).where(F.col("tweet_volume") >= F.col("median_volume"))


def low_trending(obs: DataFrame) -> DataFrame:
    """Trending observations strictly below their snapshot's median volume."""
    return trending(with_median(obs)).where(F.col("tweet_volume") < F.col("median_volume"))


def category_labels(name: Column, volume: Column, median: Column) -> Column:
    """Every category of one observation; a trending row carries two labels."""
    return (
        F.when(is_hashtag(name), F.array(F.lit(HASHTAGS)))
        .when(volume.isNull(), F.array(F.lit(EMERGING)))
        .when(volume >= median, F.array(F.lit(TRENDING), F.lit(TOP)))
        .otherwise(F.array(F.lit(TRENDING), F.lit(LOW)))
    )


def categorize(obs: DataFrame) -> DataFrame:
    """One row per observation and category it belongs to, in column `category`."""
    obs = with_median(obs)
    labels = category_labels(F.col("name"), F.col("tweet_volume"), F.col("median_volume"))
    return obs.withColumn("category", F.explode(labels)).drop("median_volume")
