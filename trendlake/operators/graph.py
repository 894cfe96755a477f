"""Topic co-occurrence, its connected clusters, and similar places.

Pairs are only formed inside one snapshot's list, and only among names that
can still reach the threshold: a pair needs both names in at least
`min_snapshots` snapshots, so rarer names are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.plans.workspace import saved, shared_root


def listed_names(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and distinct non-null name of its list `names`."""
    return snapshots.select("place_id", "as_of", F.explode(F.array_distinct("names")).alias("name")).where("name is not null")


def _frequent_names(snapshots: DataFrame, min_snapshots: int) -> tuple[DataFrame, DataFrame]:
    """Names in at least `min_snapshots` snapshots with short ids, and one row per snapshot and such name."""
    listed = listed_names(saved(snapshots.select("place_id", "as_of", "names"), "snapshot-names"))
    frequent = listed.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_snapshots)
    ids = saved(frequent.select("name", F.monotonically_increasing_id().alias("id")), "frequent-names")
    return ids, listed.join(ids, "name").select("place_id", "as_of", "id")


def _snapshot_pairs(names: DataFrame, *snapshot: str) -> DataFrame:
    """Each pair `a`, `b` of ids that a snapshot lists, formed where its rows lie; `snapshot` are the columns naming it."""
    lists = names.groupBy(*snapshot).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    n = F.size("ids")
    pairs = F.flatten(
        F.transform(
            "ids",
            lambda a, i: F.transform(
                F.slice("ids", i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
    return lists.where(n >= 2).select(*snapshot, F.explode(pairs).alias("p")).select(*snapshot, "p.a", "p.b")


def _named(pairs: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """Pairs of ids as `name_a` < `name_b`, with their other `columns`."""
    named = pairs.join(ids.toDF("name_1", "a"), "a").join(ids.toDF("name_2", "b"), "b")
    return named.select(F.least("name_1", "name_2").alias("name_a"), F.greatest("name_1", "name_2").alias("name_b"), *columns)


def cooccurring(snapshots: DataFrame, min_snapshots: int = 50) -> DataFrame:
    """Pairs of names listed together in at least `min_snapshots` counted snapshots, with the places involved.

    Pairs hold short ids in place of names. A place's snapshots of one year are dealt to
    one task, which counts their pairs before these are shuffled: a topic
    stays listed for hours, so most pairs recur there.
    """
    ids, names = _frequent_names(snapshots, min_snapshots)
    dealt = names.withColumn("year", F.date_trunc("year", "as_of")).repartition("place_id", "year")
    yearly = _snapshot_pairs(dealt, "place_id", "year", "as_of").groupBy("place_id", "year", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    # Dealt by pair alone, so that counting per place and then per pair needs no other shuffle.
    per_place = yearly.select("a", "b", "place_id", "n").repartition("a", "b").groupBy("a", "b", "place_id").agg(F.sum("n").alias("n"))
    counted = (
        per_place.groupBy("a", "b")
        .agg(F.sum("n").alias("snapshots"), F.count(F.lit(1)).alias("places"))
        .where(F.col("snapshots") >= min_snapshots)
    )
    return _named(counted, ids, "snapshots", "places")


def cooccurrence_edges(snapshots: DataFrame, min_snapshots: int = 50) -> DataFrame:
    """The pairs of `cooccurring` with their snapshots, without the places involved.

    As places need not be told apart, snapshots are dealt by time: places list much the
    same topics at a time, so a task counts the pairs of all places together and
    what is shuffled grows with the different pairs, not with the places.
    """
    ids, names = _frequent_names(snapshots, min_snapshots)
    pairs = _snapshot_pairs(names.repartitionByRange("as_of", "place_id"), "as_of", "place_id")
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("snapshots")).where(F.col("snapshots") >= min_snapshots)
    return _named(counted, ids, "snapshots")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the least vertex of its component.

    Each round takes the least label among a vertex's neighbours, then lets
    every vertex take the label of its label (pointer jumping), so labels
    travel exponentially far and rounds grow with the logarithm of the
    component's diameter. The loop runs until no label changes. Lineage is
    cut every round with a reliable checkpoint in the shared folder, so a
    lost executor recomputes one round at most. Hub vertices and big
    components are skewed join keys; adaptive execution splits them.
    """
    shared_root(edges.sparkSession)  # makes sure checkpoints have a folder
    both = edges.select(F.col("name_a").alias("src"), F.col("name_b").alias("dst")).unionByName(
        edges.select(F.col("name_b").alias("src"), F.col("name_a").alias("dst"))
    )
    both = both.checkpoint()
    labels = both.groupBy(F.col("src").alias("name")).agg(F.least(F.min("dst"), F.first("src")).alias("cluster"))
    labels = labels.checkpoint()
    while True:
        proposals = (
            both.join(labels.withColumnRenamed("name", "src"), "src")
            .groupBy(F.col("dst").alias("name"))
            .agg(F.min("cluster").alias("proposed"))
        )
        step = labels.join(proposals, "name", "left").select(
            "name", F.least("cluster", F.coalesce("proposed", "cluster")).alias("cluster")
        )
        target = step.select(F.col("name").alias("cluster"), F.col("cluster").alias("jump"))
        jumped = step.join(target, "cluster", "left").select(
            "name", F.least("cluster", F.coalesce("jump", "cluster")).alias("cluster")
        )
        updated = (
            jumped.join(labels.withColumnRenamed("cluster", "before"), "name")
            .withColumn("changed", F.col("cluster") < F.col("before"))
            .drop("before")
            .checkpoint()
        )
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("name", "cluster")
        if changed == 0:
            break
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("name", "cluster", "cluster_size")


def similar_places(snapshots: DataFrame, threshold: float = 0.3, min_names: int = 100) -> DataFrame:
    """Pairs of places whose sets of names have a Jaccard similarity of at least `threshold`.

    Only places with at least `min_names` names take part. Shared names are counted
    name by name, from the places that list each, so what is shuffled grows with
    the sets and with the pairs of places, not with the product of both. `est_jaccard` is exact.
    """
    sets = listed_names(snapshots).select("place_id", "name").distinct()
    sizes = sets.groupBy("place_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_names)
    by_name = sets.join(sizes, "place_id", "left_semi").groupBy("name").agg(F.collect_list("place_id").alias("places"))
    first = by_name.select("places", F.explode("places").alias("place_a"))
    later = F.filter("places", lambda b: b > F.col("place_a"))
    shared = first.select("place_a", F.explode(later).alias("place_b")).groupBy("place_a", "place_b").agg(F.count(F.lit(1)).alias("shared"))
    sized = shared.join(sizes.toDF("place_a", "size_a"), "place_a").join(sizes.toDF("place_b", "size_b"), "place_b")
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return sized.select("place_a", "place_b", jaccard.alias("est_jaccard")).where(F.col("est_jaccard") >= threshold)
