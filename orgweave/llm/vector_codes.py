"""Compresses vectors to one byte per part (product quantisation) in exact integers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Codebooks start as the parts of the
vectors with the smallest ids and are then fitted to all vectors: tasks assign
their vectors and send only sums per entry.

The nearest entry is found by an equal-average search.  Entries are sorted by
the sum of their components.  By the Cauchy-Schwarz inequality a squared distance is at
least the squared difference of the sums over the dimension, so the
search goes outwards from a part's own sum and ends once that bound is
above the best distance found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.session import shared_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024

# Components from this size on would take squared distances beyond 64 bits.
TOO_LARGE = 1 << 16

# Parts with similar sums are searched together, some entries at a time.
_BLOCK, _STEP = 1024, 32


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each point, and its squared distance; ties go to the lower index."""
    width = entries.shape[1]
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.float64 if 4 * width * int(largest) ** 2 < 2**53 else np.int64
    order = np.argsort(entries.sum(1), kind="stable")
    sums = entries.sum(1)[order]
    entries = entries.astype(exact)
    lengths = (entries * entries).sum(1)
    index, distance = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    by_sum = np.argsort(points.sum(1))
    for first in range(0, len(points), _BLOCK):
        block = by_sum[first : first + _BLOCK]
        part, own = points[block].astype(exact), points[block].sum(1)
        length = (part * part).sum(1)
        best = np.full(len(block), np.iinfo(np.int64).max)
        found = np.full(len(block), len(entries))

        def try_entries(tried: np.ndarray) -> None:
            tried = np.sort(tried)  # so that the first of equal distances has the lowest index
            squared = length[:, None] - 2 * (part @ entries[tried].T) + lengths[tried]
            place = squared.argmin(1)
            near = squared[np.arange(len(block)), place].astype(np.int64)
            better = (near < best) | ((near == best) & (tried[place] < found))
            best[better], found[better] = near[better], tried[place][better]

        def in_reach(gap: np.ndarray) -> bool:
            return bool(((gap <= 0) | (gap.astype(np.float64) ** 2 <= width * best.astype(np.float64) * (1 + 1e-12))).any())

        low = high = int(np.searchsorted(sums, own[len(own) // 2]))
        while True:
            up = high < len(sums) and in_reach(sums[high] - own)
            if up:
                try_entries(order[high : high + _STEP])
                high += _STEP
            down = low > 0 and in_reach(own - sums[low - 1])
            if down:
                try_entries(order[max(low - _STEP, 0) : low])
                low -= _STEP
            if not up and not down:
                break
        index[block], distance[block] = found, best
    return index, distance


def _integers(vectors: pa.Array) -> np.ndarray:
    """The components times SCALE, rounded down, one row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(vectors), -1)


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, PARTS, axis=1)


def usable_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``vectors`` without those that can't be compressed.

    Left out are null and empty vectors, those with null, non-finite or huge components
    (TOO_LARGE or more), and those whose length differs from the first one's by ``key``.
    """
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))
    sound = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)
    first = sound.select(key, F.size(vector).alias("n")).orderBy(key, "n").limit(1).collect()
    return sound.where(F.size(vector) == first[0].n) if first else sound


def _sums(codebooks: list[np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that assigns its vectors and returns, for each part and entry, the number and the sums of its parts."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        totals = [np.zeros(book.shape, np.int64) for book in codebooks]
        for batch in batches:
            for part, book, count, total in zip(_parts(_integers(batch.column(0))), codebooks, counts, totals):
                index, _ = nearest(part, book)
                count += np.bincount(index, minlength=len(book))
                for place in range(part.shape[1]):
                    total[:, place] += np.bincount(index, part[:, place], len(book)).astype(np.int64)
        for part, (count, total) in enumerate(zip(counts, totals)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), part)), pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                names=["part", "entry", "n", "sums"],
            )

    return task


def fit_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> list[np.ndarray]:
    """One codebook per part, each an array with a row per entry, fitted to usable ``vectors``.

    With fewer than ENTRIES vectors the codebooks are shorter; without any there are none.  Rows with
    the same ``key`` are ordered by their vectors.  Vectors whose length is no multiple of PARTS
    have longer parts first.
    """
    start = vectors.select(F.col(vector).alias("v")).orderBy(F.col(key), "v").limit(ENTRIES).collect()
    if not start:
        return []
    codebooks = [book.copy() for book in _parts(_integers(pa.array([row.v for row in start], pa.list_(pa.float64()))))]
    width = max(book.shape[1] for book in codebooks)
    sums = [F.sum(F.get("sums", F.lit(place))).alias(f"sum_{place}") for place in range(width)]
    for _ in range(ROUNDS):
        assigned = vectors.select(vector).mapInArrow(_sums(codebooks), "part long, entry long, n long, sums array<long>")
        for part, entry, n, *total in assigned.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            book = codebooks[part]
            book[entry] = np.array(total[: book.shape[1]]) // n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """Usable ``vectors`` as ``row``, with ``code`` (binary, one byte per part) and ``error`` (squared distance to what the code stands for)."""
    rows = vectors.select(F.struct("*").alias("row"), F.col(vector).alias("v"))
    schema = rows.select("row").schema.add("code", "binary").add("error", "long")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest(part, book) for part, book in zip(_parts(_integers(batch.column("v"))), codebooks)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                errors = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)],
                    names=["row", "code", "error"],
                )

    return rows.mapInArrow(task, schema)


def decode_vector(code: bytes, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, code)]) / SCALE


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error summed per label, and a digest of the codebooks."""
    shared_dir(spark)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    vectors = usable_vectors(table).checkpoint()
    codebooks = fit_codebooks(vectors)
    encoded = encode_vectors(vectors, codebooks).select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    by_label = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    listed = ",".join(str(value) for book in codebooks for value in book.ravel())
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(listed).cast("binary"), 256).alias("codebooks_sha256")
    )
