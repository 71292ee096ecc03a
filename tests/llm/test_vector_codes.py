"""Vector codes against a plain version that looks at every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from orgweave.llm import vector_codes


def plain_codes(rows):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[0])
    if not kept:
        return Counter()
    width = len(kept[0][1]) // 4
    parts = np.array([v for _, v, _ in kept], np.int64).reshape(len(kept), 4, width)
    books = parts[:256].copy()
    for turn in range(5):
        squared = ((parts[:, None] - books[None]) ** 2).sum(3)
        chosen, errors = squared.argmin(1), squared.min(1).sum(1)
        if turn < 4:
            for part in range(4):
                for entry in set(chosen[:, part].tolist()):
                    members = parts[chosen[:, part] == entry, part]
                    books[entry, part] = members.sum(0) // len(members)
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    codes = ["".join(f"{entry:02x}" for entry in row) for row in chosen.tolist()]
    return Counter((i, code, error, by_label[label], digest) for (i, _, label), code, error in zip(kept, codes, errors.tolist()))


def table(spark, tmp_path, rows):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name", ["small", "odd"])
def test_given_tables(spark, small_dir, odd_dir, name):
    folder = small_dir if name == "small" else odd_dir
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert Counter(map(tuple, vector_codes.compressed_embeddings(spark, folder).collect())) == plain_codes(rows)


@pytest.mark.parametrize("size", [0, 3, 900])
def test_odd_rows(spark, tmp_path, size):
    """Nulls, non-finite numbers, many equal vectors, and ties; some components make the sums misleading."""
    random = Random(size)
    rows = [(n, [random.choice([-0.5, 0.0, 0.25, 1.0, 300.0]) for _ in range(8)], n % 3 or None) for n in range(size)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows += [(10_000 + n, vector, None) for n, vector in enumerate(odd)]
    random.shuffle(rows)
    got = vector_codes.compressed_embeddings(spark, table(spark, tmp_path, rows)).collect()
    assert Counter(map(tuple, got)) == plain_codes(rows)


def test_vectors_that_do_not_fit(spark):
    """Other lengths and huge components are left out; other columns come back, whatever their names."""
    rows = [(1, [1.0] * 6, "a"), (2, [1.0] * 5, "b"), (3, [1e9] * 6, "c"), (4, [2.0] * 6, None), (4, [2.0] * 6, None)]
    vectors = vector_codes.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string"))
    codebooks = vector_codes.fit_codebooks(vectors)
    encoded = vector_codes.encode_vectors(vectors, codebooks).collect()
    assert Counter((r.row.vec_id, r.row.code, r.error) for r in encoded) == {(1, "a", 0): 1, (4, None, 0): 2}
    for row in encoded:
        assert vector_codes.decode_vector(row.code, codebooks).tolist() == row.row.embedding
