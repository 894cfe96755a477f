"""Filled windows give every document back and have no padding; least squares meets its conditions."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlake.llm import window_filling
from trendlake.llm.word_pieces import WordPieces


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def test_words_have_the_ids_of_the_whole_text(definition):
    draw = random.Random(1)
    parts = [*"ab' ST\n\ẗé12<|>., 　\x1cſİΣß", "<|endoftext|>", "'s", "  "]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(5000)]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    got = WordPieces(definition, remember=1000)
    for i in range(0, len(texts), 100):
        assert got.encode(texts[i : i + 100]) == [np.array(e.ids, "<u4").tobytes() for e in whole[i : i + 100]]


def test_least_squares_meets_its_conditions():
    draw = np.random.default_rng(3)
    for _ in range(30):
        matrix, target = draw.random((8, 30)), draw.random(8) * draw.choice([1, 100])
        matrix[:, 0] = 0
        x = window_filling.nonnegative_least_squares(matrix, target)
        slope = matrix.T @ (target - matrix @ x)
        assert x.min() >= 0 and slope.max() < 1e-5 and abs(slope[x > 0]).max(initial=0) < 1e-5


@pytest.mark.parametrize("capacity", [64, 100, 4096])
def test_every_document_comes_back_without_padding(spark, definition, capacity):
    draw = random.Random(capacity)
    texts = [" ".join(draw.choice(["sun", "Moon", "unbelievable", "é"]) for _ in range(draw.choice((1, 7, 30, 300)))) for _ in range(400)]
    texts += ["", None, None, " \n ", "word " * 9000]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    known = Tokenizer.from_str(definition)
    encoded = lambda text: [*known.encode(text or "", add_special_tokens=False).ids, 2]

    pieces = window_filling.fill_windows(docs, definition, capacity, keep_ids=True).collect()
    whole, windows = {}, {}
    for p in pieces:
        assert p["length"] == len(p["ids"]) and p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
        whole.setdefault(p["doc_id"], []).append((p["start"], p["ids"], p["doc_tokens"]))
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert set(whole) == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        if doc_id != 3:
            got = sorted(whole[doc_id])
            assert sum((ids for _, ids, _ in got), []) == encoded(text)
            assert [start for start, *_ in got] == [sum(len(ids) for _, ids, _ in got[:i]) for i in range(len(got))]
            assert {n for *_, n in got} == {len(encoded(text))}
    assert sum(len(ids) for _, ids, _ in whole[3]) == 2 * len(encoded(texts[3]))
    for own in windows.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity and (end == capacity or end & (end - 1) == 0)
    # Only residuals are cut: most documents that fit a window stay whole.
    short = [d for d, parts in whole.items() if d != 3 and parts[0][2] < capacity]
    assert sum(len(whole[d]) == 1 for d in short) > 0.7 * len(short)


def test_no_documents(spark, definition):
    assert window_filling.fill_windows(spark.createDataFrame([], "doc_id int, text string"), definition).count() == 0


@pytest.mark.parametrize("counts", [{3000: 1000}, {4096: 5}, {1: 3}, {2049: 7, 2048: 1}, {1: 10**9, 4095: 10**9}])
def test_the_row_of_residuals_fills_all_holes(counts):
    layout = window_filling.lay_out(counts, 4096)
    lengths = np.repeat(*np.array(sorted((n, 1) for n in counts)).T)
    ends = [*layout.slots[1:, 0], sum(counts.values())]
    in_row = 0
    for (first, sequence, row), end in zip(layout.slots.tolist(), ends):
        length = lengths[np.searchsorted(layout.first_rank[lengths], first, "right") - 1]
        if sequence < 0:
            assert row == in_row
            in_row += (end - first) * length
    starts = layout.holes[:, 0].tolist()
    assert all((b - a) % size == 0 for a, b, size in zip(starts, [*starts[1:], in_row], layout.holes[:, 1]))
    assert not in_row or starts[0] == 0
