"""Learnt operators on held-out rows, vectors against brute force, and pages; all rows are made up here."""

import random

import numpy as np
import pytest

from trendlake.llm import boilerplate, languages, neighbours, quality

SOUNDS = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "que", "nho"]}


def prose(draw, parts, n):
    return " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, SOUNDS[lang], 5 + i % 30), lang) for i in range(300) for lang in [sorted(SOUNDS)[i % 3]]]
    docs = spark.createDataFrame([*rows, (300, None, "aa"), (301, "12 !?", None), (302, "", "bb")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in languages.identify(docs, languages.train(docs.where("doc_id % 5 != 0"))).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.5 for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (300, 301, 302))
    untaught = languages.identify(docs, languages.train(docs.where("false")))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


@pytest.mark.parametrize("n", [60, 1500])
def test_noise_is_flagged_whatever_the_size_of_the_table(spark, n):
    draw = random.Random(4)
    rows = [(i, prose(draw, SOUNDS[lang], 40), lang) for i in range(n) for lang in [sorted(SOUNDS)[i % 3]]]
    # Made-up noise: random letters, and signs with a few letters.
    noise = ["".join(draw.choices("bdfgjpqtwxyz", k=600)) for _ in range(20)] + ["".join(draw.choices("#$%&*019 jx", k=900)) for _ in range(20)]
    docs = spark.createDataFrame([*rows, *((None, text, None) for text in noise)], "doc_id long, text string, lang string")
    model = languages.train(docs)
    told = languages.identify(docs, model).collect()
    assert all(r["lang_pred"] in SOUNDS and r["fits"] == (r["doc_id"] is not None) for r in told)
    kept = languages.without_noise(docs, model)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
    assert languages.without_noise(docs, languages.train(docs.where("false"))).count() == len(rows) + len(noise)


@pytest.mark.parametrize("n", [1, 2, 4, 6, 30])
def test_codewords_differ(n):
    codes = languages.codewords(n)
    assert codes.shape[0] == n and len({tuple(c) for c in codes}) == n


def test_quality_on_held_out_texts(spark):
    draw = random.Random(2)
    texts = [prose(draw, SOUNDS["aa"], 40) + ("" if i % 2 else " ###$$$" * 20) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(200, 300)) and 0 <= got[300] == got[301] <= 1
    alike = {r["score"] for r in quality.score_quality(docs, labels.where("quality = 1")).collect()}
    assert len(alike) == 1 and alike.pop() > 0.9


def test_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 32)).astype(np.float32)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0])]
    table = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    got = neighbours.nearest(neighbours.build_index(table, rows=150), table.where("id % 20 = 0"), k=10, rows=7).toPandas()
    scores, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for i, found in got.sort_values("rank").groupby("query_id"):
        best = sorted((-scores[i, j], j) for j in range(400) if j != i)[:10]
        hits += len({j for _, j in best} & set(found["vec_id"]))
        assert found["score"].tolist() == pytest.approx([scores[i, j] for j in found["vec_id"]])
    assert got["query_id"].nunique() == 20 and hits >= 0.9 * 200


def test_boilerplate_lines(spark):
    page = "<head><title>t</title></head><p>Menu</p><div>own {}</div><script>x</script><p>Menu"
    rows = [(i, "http://A.example/p", page.format(i)) for i in range(5)]
    rows += [(9, "http://b.example", "<p>Menu</p>"), (10, None, "<p>Menu</p>"), (11, "http://a.example", None)]
    got = {r["page_id"]: r for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all((got[i]["n_lines"], got[i]["n_removed"], got[i]["text"]) == (3, 2, f"own {i}") for i in range(5))
    assert got[9]["text"] == got[10]["text"] == "Menu" and got[11]["n_lines"] == 0
