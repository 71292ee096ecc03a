"""Removal of repeated passages against a plain version with a set of all earlier passages."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from orgweave.llm import repeated_passages


def plain_removal(rows, size):
    """(doc_id, spans, kept bytes) of every row; rows of one document are looked up before any is added."""
    seen, want = set(), Counter()
    rows = sorted(((i is None, i or 0), i, (text or "").encode()) for i, text in rows)
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        for _, doc_id, data in group:
            gone = bytearray(len(data))
            for start in range(len(data) - size + 1):
                if data[start : start + size] in seen:
                    gone[start : start + size] = b"\1" * size
            spans = [[n for n, _ in run] for bit, run in groupby(enumerate(gone), key=lambda g: g[1]) if bit]
            spans = tuple((run[0], run[-1] + 1) for run in spans)
            want[doc_id, spans, bytes(b for b, bit in zip(data, gone) if not bit)] += 1
        for _, _, data in group:
            seen.update(data[start : start + size] for start in range(len(data) - size + 1))
    return want


def removal(docs, size):
    rows = repeated_passages.remove_repeated_passages(docs, size).collect()
    return Counter((r.doc_id, tuple((s.start, s.end) for s in r.removed), bytes(r.kept)) for r in rows)


# Made up for the test: a passage in different surroundings, runs of one character, and letters of several bytes.
PASSAGE = "The committee shall meet on the first Monday of every month, and its minutes are public."
ODD = [
    (9, PASSAGE), (3, f"Before. {PASSAGE} After."), (5, PASSAGE[:49]), (6, PASSAGE[:50]), (None, PASSAGE), (None, f"x{PASSAGE}"), (7, None), (8, ""),
    (10, "a" * 49), (11, "a" * 400), (12, "a" * 50), (13, "b" + "a" * 300 + "b"), (14, "é" * 60), (15, "zé" + "é" * 40), (15, "é" * 60), (16, f"{PASSAGE}{PASSAGE}"),
    (17, "ab" * 100), (18, "ba" * 100), (3, f"Before. {PASSAGE} After."),
]


@pytest.mark.parametrize("bucket_bytes", [repeated_passages.BUCKET_BYTES, 90])
@pytest.mark.parametrize("size", [8, 17, 50])
def test_odd_rows(spark, monkeypatch, size, bucket_bytes):
    """With small buckets every common anchor is crowded, so that its windows are sent one by one."""
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    random = Random(size)
    words = [f"w{n:03}" for n in range(30)]
    rows = ODD + [(100 + n, " ".join(random.choices(words, k=40)) + PASSAGE[n % 9 :] + random.choice(words)) for n in range(60)]
    docs = spark.createDataFrame([(i, text, "k") for i, text in rows], "doc_id long, text string, kept string").repartition(3)
    assert removal(docs, size) == plain_removal(rows, size)


def test_given_table(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        assert removal(docs, 50) == plain_removal([(r.doc_id, r.text) for r in docs.collect()], 50)


def test_no_documents(spark):
    assert not removal(spark.createDataFrame([], "doc_id long, text string"), 50)
