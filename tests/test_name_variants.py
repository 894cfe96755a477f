"""Name variants against a brute-force grouping in plain Python."""

import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from trendlake.operators.audits import name_variants


def brute_force(names):
    groups = defaultdict(lambda: [set(), 0])
    for name in names:
        if name is None:
            continue
        key = unicodedata.normalize("NFC", name.strip()).lower()
        groups[key][0].add(name)
        groups[key][1] += 1
    return {k: (len(v[0]), sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}


def test_variants_of_made_up_names(spark):
    # Invented names: case, surrounding spaces, a decomposed accent and a tab.
    names = ["Lagos", "lagos", " Lagos ", "Café", "Café", "\tCAFÉ", "Solo", None, "", " "]
    obs = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["normal_name"]: (r["variants"], list(r["variant_names"]), r["observations"]) for r in name_variants(obs).collect()}
    assert got == brute_force(names)
    assert got["lagos"][0] == 3 and got["café"][0] == 3


def test_variants_on_landed_names(spark, sf001):
    from trendlake.plans import jobs

    obs = jobs.trends_flatten(spark, sf001)
    names = [r["name"] for r in obs.select("name").collect()]
    got = {r["normal_name"]: (r["variants"], list(r["variant_names"]), r["observations"]) for r in name_variants(obs).collect()}
    assert got == brute_force(names)
    assert obs.where(F.col("name").isNotNull()).count() >= sum(v[2] for v in got.values())
