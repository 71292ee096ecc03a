"""Shared passages, and likeness of texts without spaces."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from orgweave.llm.fingerprints import anchors, fingerprint, likeness, shared_passages


def test_finds_a_short_passage_in_long_texts(spark):
    random = Random(5)
    # Made up for the test: numbers as words.
    one, other, passage = ([str(random.randrange(10**9)) for _ in range(n)] for n in (9_900, 9_900, 100))
    texts = [" ".join(one[:3000] + passage + one[3000:]), " ".join(other[:7000] + passage + other[7000:])]
    sides = [spark.createDataFrame([(1, text)], "pair long, text string").select("pair", anchors(F.col("text")).alias("anchors")) for text in texts]
    found = shared_passages(*sides, ["pair"]).collect()
    assert len(found) == 1
    assert found[0].other_place - found[0].place == 4000
    assert 3000 <= found[0].place < 3005 and 90 <= found[0].length <= 100


def test_insertion_in_unspaced_text(spark):
    random = Random(6)
    text = "".join(chr(random.randrange(0x4E00, 0x9000)) for _ in range(2000))  # made up for the test
    docs = spark.createDataFrame([(text, "x" + text)], "one string, other string")
    prints = [fingerprint(anchors(F.col(side))) for side in ("one", "other")]
    assert docs.select(likeness(*prints)).first()[0] > 0.9
