"""Corpus operators against brute force on small texts that are made up here, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import exact_copies, licenses, mixing, near_duplicates, packing, repeated_passages

WHITE = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, rows int, bitmap string, tile long"  # extra columns with names used inside
EMPTY = "doc_id long, text string, sources array<string>"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [a + b for a in "bdfgklm" for b in ("a", "é", "O", "un", "is")]
    made = lambda n: [draw.choice(words) for _ in range(n)]
    passage, rows = made(70), []
    for i in range(60):
        own = made(draw.choice((0, 1, 3, 4, 5, 9, 60, 200)))
        if i % 5 == 0:
            own = own[:30] + passage[: draw.choice((49, 50, 70))] + own[30:]
        rows.append(" ".join(own))
        if i % 4 == 0 and own:
            own[draw.randrange(len(own))] = "edited"
            rows.append("\n".join(own))
    rows += [rows[10], rows[10], "", None, None, " \t\n", "x" * 30000, " ".join(passage * 40)]
    draw.shuffle(rows)
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_without_ids(spark):
    words = [f"w{i}" for i in range(100)]
    middle = " ".join(words)
    near, far, other = " ".join(["x"] * 12 + words[12:]), " ".join(words[:88] + ["y"] * 12), " ".join(words[::-1])
    # Only the text without an id links the two others; two more texts without ids are near each other alone.
    rows = [(7, near, 1), (None, middle, 2), (None, middle, 3), (9, far, 4), (None, other, 5), (None, other + " z", 6), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rows int")
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0)] * 3 + [(0, 7)] * 2 + [(7, 7), (9, 7)]
    kept = near_duplicates.without_near_duplicates(docs)
    stay = {r["rows"] for r in kept.collect()}
    assert kept.columns == docs.columns and len(stay) == 3 and {1, 7} < stay and stay & {5, 6}


@pytest.mark.parametrize("window", [4, 50])
def test_repeated_passages(docs, texts, window):
    words = {i: re.findall(WHITE, t or "") for i, t in texts.items()}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    got = by_id(repeated_passages.remove_repeated_passages(docs, window))
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(w), len(gone), kept)


@pytest.mark.parametrize("name", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_copies_with_good_and_clashing_hashes(docs, texts, name):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    for i, r in by_id(exact_copies.exact_copies(docs, name)).items():
        own = groups[texts[i] or ""]
        digest = hashlib.sha256((texts[i] or "").encode()).hexdigest()
        assert tuple(r)[1:] == (max(own), len(own), i == max(own), digest)


def test_repeated_rows_keep_one(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "c")]
    kept = exact_copies.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a"), (2, "b"), (None, "c")]


def test_packing_is_a_round_trip(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = Path(os.environ["TOKENIZER_DIR"])
    whole = tokenizers.Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, (folder / "byte_bpe_50k.tiktoken").read_bytes(), capacity=128, keep_ids=True).toPandas()
    for i, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == whole.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (len(pieces) == 1) == (len(ids) <= 128) and (pieces["length"][1:] == 128).all()
        assert [zlib.crc32(x) for x in pieces["ids"]] == pieces["ids_crc32"].tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 128
    assert got["sequence_id"].nunique() <= 1.05 * got["length"].sum() / 128 + 1


def test_plan_serves_every_piece():
    draw = random.Random(3)
    counts = {draw.randrange(1, 101): draw.randrange(1, 4000) for _ in range(60)} | {30: 200_000}
    plan, served = packing.plan_sequences(counts, 100), {}
    for configuration, n in plan.items():
        assert sum(length * times for length, times in configuration) <= 100
        for length, times in configuration:
            served[length] = served.get(length, 0) + n * times
    assert served == counts


def test_flow_spreads_repeats_and_meets_targets():
    flow = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 5}, {"a": 20, "b": 15})
    given = {p: sum(n for (q, _), n in flow.items() if q == p) for p, _ in flow}
    assert sum(n for (_, s), n in flow.items() if s == "a") == 20 and sum(flow.values()) == 35
    assert given[("a",)] + given[("a", "b")] + given[("b",)] == 35 and min(given[p] / n for p, n in ((("a",), 10), (("b",), 5))) >= 1
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": 295 / 3, None: 590 / 3}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3 :][:1]) for i in range(600)] + [(600, None, None), (601, "x", [])]
    docs = spark.createDataFrame(rows, EMPTY)
    once, again = (sorted(map(tuple, mixing.mix_sources(docs.repartition(n)).select("doc_id", "size", "copies").collect())) for n in (1, 5))
    assert once == again and max(c for *_, c in once) <= 2
    for r in mixing.mix_sources(docs).groupBy("sources", "targets").agg(F.sum(F.expr("size * copies")).alias("taken")).collect():
        assert abs(r["taken"] - r["targets"][0]["target"]) <= 8


def test_license_rules(spark):
    texts = {
        1: "Released UNDER-the MIT, License. Again: under the mit license",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "cc by nc sa 4.0 and all rights reserved",
        4: "he ate the mit under",
        5: None,
    }
    got = by_id(licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert tuple(got[1])[1:7] == (10, 2, 1, 6, "mit", "mit")
    assert tuple(got[2])[1:7] == (8, 1, 3, 3, "apache-2", "apache-2")
    assert got[3]["base_labels"] == "cc-by-nc" and {"all-rights-reserved", "cc-by-nc-sa-4"} <= set(got[3]["labels"].split(","))
    assert tuple(got[4])[1:] == (5, 0, None, None, "", "", 0.0) and tuple(got[5])[1:] == (0, 0, None, None, "", "", 0.0)
    assert sum(map(len, licenses.rules().values())) > 200


GRANT = "Permission is hereby granted, free of charge, to any person"
FORMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
 * the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. """
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ENDORSE, AS_IS = "Neither the name of the holder nor others may be used to endorse products. ", "THIS SOFTWARE IS PROVIDED 'AS IS'"
ADVERTISE = "3. All advertising materials mentioning features or use of this software must display the following: "
FREEDOM = "designed to take away your freedom to share and change "


def test_license_names_and_wordings(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: Unlicense": "unlicense",
        "SPDX-License-Identifier: 0BSD": "0bsd",
        "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: BSL-1.0": "boost-1",
        "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND BSD-3-Clause": "bsd-3,gpl-2,mit",
        "GPLv3": "gpl-3",
        "GPLv2+": "gpl-2",
        "LGPLv2.1": "lgpl-2",
        "GPL3": "gpl-3",
        "under the AGPLv3 license": "agpl-3",
        "Apache2 licence": "apache-2",
        "/etc/apache2/sites": "",
        "License: MIT": "mit",
        "License: GPL v3": "gpl-3",
        "MIT licensed": "mit",
        "under version 2 of the GNU GPL": "gpl-2",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4",
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2",
        "3-clause BSD license": "bsd-3",
        "Simplified BSD License": "bsd-2",
        f"{GRANT} obtaining a copy of this software": "mit",
        "this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
        f"{GRANT} obtaining a copy of this software, to whom it is furnished to do so. THE SOFTWARE IS PROVIDED": "mit-0",
        f"{GRANT} obtaining a copy of this software and associated documentation files (the 'Software'), to deal with the Software": "ncsa",
        f"{GRANT} obtaining a copy of the Font Software": "ofl-1",
        f"{GRANT} or organization obtaining a copy of the software": "boost-1",
        FORMS: "bsd",
        FORMS + AS_IS: "bsd-2",
        FORMS + ENDORSE + AS_IS: "bsd-3",
        FORMS + ADVERTISE + ENDORSE + AS_IS: "bsd-4",
        FORMS + "This product includes software developed by the Apache Group. " + AS_IS: "apache-1",
        f"{ISC}, provided that the above copyright notice appears": "isc",
        f"{ISC}. THE SOFTWARE IS PROVIDED": "0bsd",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose": "hpnd",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "You just DO WHAT THE FUCK YOU WANT TO.": "wtfpl",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an 'AS IS' BASIS": "apache-2",
        "terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document": "apache-2",
        FREEDOM + "it. By contrast, the GNU General Public License is": "gpl-2",
        FREEDOM + "it. By contrast, the GNU General Public Licenses are": "lgpl-2",
        FREEDOM + "the works. By contrast, the GNU General Public License is": "gpl-3",
        FREEDOM + "the works. By contrast, our General Public Licenses are": "agpl-3",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License": "lgpl-3",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "The person who associated a work with this deed has dedicated the work to the public domain": "cc0-1",
        "submit it under the limit of the permit": "",
    }
    got = by_id(licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {text: got[i]["labels"] for i, text in enumerate(texts)} == texts


def test_empty_tables(spark):
    none = spark.createDataFrame([], EMPTY)
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.without_near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert exact_copies.without_copies(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, ranks).count() == 0
    assert licenses.find_licenses(none).count() == 0
