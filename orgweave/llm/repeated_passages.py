"""Removes passages that an earlier document already holds, byte by byte.

The documents that hold a passage must meet in one task.  So every stretch of text belongs to a
bucket that its own content names: of all 16-byte pieces in a window of ``min_bytes``, the one with the
lowest hash, its anchor, decides.  Neighbouring windows mostly agree and form one stretch, and equal windows always
belong to the same bucket, wherever they stand.

1. Texts are packed into blocks.  Each block sends the hashes of its anchors with their counts, and learns which of them
   other documents hold too.
2. Only stretches with such an anchor are sent to their buckets.  Those that recur within a
   block are settled there, so that a passage which very many documents share leaves each block once.
3. In a bucket, every place becomes a suffix, and suffixes are sorted.  Of those that agree with a suffix in
   their first ``min_bytes`` bytes, the nearest ones before and after it that belong to a smaller document
   are found by following links to ever smaller documents, as for a longest-previous-factor array.
   If there is one, the suffix starts with a repeated passage.

An anchor that stands in too many different surroundings for one bucket is crowded: its windows are sent one by one, each to a
bucket of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.text import documents, mixed, ragged, string_bytes, text_pieces
from orgweave.session import shared_dir

MIN_BYTES = 50
ANCHOR_BYTES = 16

# Bytes of a bucket on average; a task holds some ten times as much.
BUCKET_BYTES = 8 << 20

_LAST = 2**63 - 1
_DEALT = "bucket long, piece long, n int, places binary, bytes int, data binary"


def _packed(data: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(pa.py_buffer(np.ascontiguousarray(data)), asbytes=True)


def _unpacked(data: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), size, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)


_PLACES = {"doc": np.int64, "text": np.int32, "start": np.int32, "size": np.int32, "code": np.int32}


def _packed_places(columns: Iterable[np.ndarray]) -> bytes:
    """Where stretches stand.  Bytes of the same rank come together, as most of them are alike."""
    columns = [column.astype(kind) for column, kind in zip(columns, _PLACES.values())]
    return _packed(np.concatenate([column.view(np.uint8).reshape(len(column), -1).T.ravel() for column in columns]))


def _unpacked_places(packed: pa.Scalar, n: int) -> dict[str, np.ndarray]:
    planes = _unpacked(packed, n * sum(np.dtype(kind).itemsize for kind in _PLACES.values())).reshape(-1, n)
    cuts = np.cumsum([np.dtype(kind).itemsize for kind in _PLACES.values()])[:-1]
    return {name: np.ascontiguousarray(part.T).view(kind).ravel() for (name, kind), part in zip(_PLACES.items(), np.split(planes, cuts))}


def _list(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy()


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _offsets(width: int) -> list[int]:
    """Places of eight-byte words that together cover ``width`` bytes."""
    return [*range(0, width - 8, 8), width - 8]


def _hashes(words: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes from each place on."""
    hashed = np.zeros(len(places), np.uint64)
    for offset in _offsets(width):
        hashed = mixed(hashed + words[places + offset])
    return hashed


def _lowest(values: np.ndarray, count: int) -> np.ndarray:
    """The lowest of every ``count`` neighbouring values."""
    size = 1
    while size < count:
        step = min(size, count - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


@dataclass
class Stretches:
    """Stretches of texts laid end to end: where they start, their lengths, texts and anchors."""

    words: np.ndarray
    opens: np.ndarray
    size: np.ndarray
    text: np.ndarray
    anchor: np.ndarray


def stretches(data: np.ndarray, bounds: np.ndarray, min_bytes: int, anchor_bytes: int) -> Stretches:
    """Cuts texts where the anchor of the window changes.  Each stretch goes on to the end of its last window."""
    words = _words(data)
    if len(data) < min_bytes:
        return Stretches(words, *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    lowest = _lowest(_hashes(words, np.arange(len(data) - anchor_bytes + 1), anchor_bytes), min_bytes - anchor_bytes + 1)
    long_enough = np.diff(bounds) >= min_bytes
    inside = np.zeros(len(lowest) + 1, np.int8)
    inside[bounds[:-1][long_enough]] = 1
    inside[bounds[1:][long_enough] - min_bytes + 1] = -1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    turn = lowest[1:] != lowest[:-1]
    opens = np.flatnonzero(inside & np.r_[True, turn | ~inside[:-1]])
    closes = np.flatnonzero(inside & np.r_[turn | ~inside[1:], True]) + 1
    # Long runs under one anchor are cut, so that a stretch's first and last window cover it.
    run, nth = ragged(-(-(closes - opens) // min_bytes))
    opens, closes = opens[run] + nth * min_bytes, np.minimum(opens[run] + (nth + 1) * min_bytes, closes[run])
    return Stretches(words, opens, closes - opens + min_bytes - 1, np.searchsorted(bounds, opens, "right") - 1, mixed(lowest[opens]))


def _group_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(values))


def _code(anchor: np.ndarray) -> np.ndarray:
    """Tells a bucket's anchors apart."""
    return (anchor >> np.uint64(33)).astype(np.int32)


def _settled(found: Stretches, doc: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether a smaller document among these has the same stretch."""
    if not len(doc):
        return np.zeros(0, bool)
    ends = found.opens + found.size - min_bytes
    content = mixed(_hashes(found.words, found.opens, min_bytes) + found.size.astype(np.uint64)) + _hashes(found.words, ends, min_bytes)
    order = np.lexsort((doc, content))
    starts = _group_starts(content[order])
    first = np.empty(len(doc), np.int64)
    first[order] = np.repeat(doc[order][starts], np.diff(np.r_[starts, len(doc)]))
    return first < doc


def _deal(piece: int, data: np.ndarray, found: Stretches, doc: np.ndarray, start: np.ndarray, min_bytes: int, bucket: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its stretches.  Those known to be repeated go to a bucket of the piece's own, without their bytes."""
    settled = _settled(found, doc, min_bytes)
    bucket = np.where(settled, -1 - piece, bucket)
    order = np.argsort(bucket, kind="stable")
    starts = _group_starts(bucket[order])
    places, blobs, sizes = [], [], []
    for first, last in zip(starts, np.r_[starts[1:], len(order)]):
        chosen = order[first:last]
        places.append(_packed_places([doc[chosen], found.text[chosen], start[chosen], found.size[chosen], _code(found.anchor[chosen])]))
        run, nth = ragged(found.size[chosen] * ~settled[chosen])
        blobs.append(_packed(data[found.opens[chosen][run] + nth]))
        sizes.append(len(run))
    columns = {
        "bucket": pa.array(bucket[order][starts]), "piece": pa.array(np.full(len(starts), piece)),
        "n": pa.array(np.diff(np.r_[starts, len(order)]).astype(np.int32)), "places": pa.array(places, pa.binary()),
        "bytes": pa.array(sizes, pa.int32()), "data": pa.array(blobs, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        data, bounds = string_bytes(batch.column("text"))
        cuts = np.array([0, batch.num_rows])
        yield pa.RecordBatch.from_arrays(
            [_lists(batch.column("doc").to_numpy(), cuts), _lists(np.diff(bounds).astype(np.int32), cuts), pa.array([_packed(data)], pa.binary())],
            names=["doc", "size", "data"],
        )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Each row of the batches with its bytes and the bounds of the texts in them."""
    for batch in batches:
        for row in range(batch.num_rows):
            bounds = np.r_[0, np.cumsum(_list(batch, "size", row), dtype=np.int64)]
            yield batch, row, _unpacked(batch.column("data")[row], int(bounds[-1])), bounds


def _common(min_bytes: int):
    """Tells each piece which of a bucket's anchors two documents hold; those of crowded anchors come inverted."""

    def common(table: pa.Table) -> pa.Table:
        codes = table.column("code").combine_chunks()
        piece = np.repeat(table.column("piece").to_numpy(), codes.value_lengths().to_numpy())
        codes, counts = codes.flatten().to_numpy(), table.column("count").combine_chunks().flatten().to_numpy()
        order = np.argsort(codes, kind="stable")
        starts = _group_starts(codes[order])
        sizes = np.diff(np.r_[starts, len(order)])
        several = (sizes > 1) | (np.minimum.reduceat(counts[order], starts) < 0)
        crowded = np.add.reduceat(np.abs(counts[order], dtype=np.int64), starts) * min_bytes > BUCKET_BYTES
        keys = codes[order].astype(np.int64) + (table.column("bucket")[0].as_py() << 31)
        keys = np.where(np.repeat(crowded, sizes), ~keys, keys)[np.repeat(several, sizes)]
        piece = piece[order][np.repeat(several, sizes)]
        order = np.argsort(piece, kind="stable")
        firsts = _group_starts(piece[order])
        return pa.table({"piece": piece[order][firsts], "common": _lists(keys[order], np.r_[firsts, len(order)])})

    return common


def _smaller_before(docs: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """For each suffix, in order, whether a tied one before it belongs to a smaller document.

    ``link`` leads to a suffix before, and all between have no smaller document; where the one it leads to has
    no smaller document either, that one's link is taken over.
    """
    link = np.where(tied, np.arange(len(docs)) - 1, -1)
    waiting = np.flatnonzero(tied)
    while len(waiting):
        target = link[waiting]
        further = docs[target] >= docs[waiting]
        waiting, target = waiting[further], target[further]
        link[waiting] = link[target]
        waiting = waiting[link[waiting] >= 0]
    return link >= 0


def starts_repeated(words: np.ndarray, places: np.ndarray, docs: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether the ``min_bytes`` bytes from each place on also stand in a smaller document among ``docs``."""
    suffixes = [words[places + offset] for offset in _offsets(min_bytes)]
    order = np.lexsort(suffixes[::-1])
    tied = np.r_[False, np.ones(max(len(order) - 1, 0), bool)][: len(order)]
    for part in suffixes:
        tied[1:] &= part[order[1:]] == part[order[:-1]]
    ranked = docs[order]
    after = np.r_[tied[1:], False][: len(order)][::-1]
    repeated = np.empty(len(order), bool)
    repeated[order] = _smaller_before(ranked, tied) | _smaller_before(ranked[::-1], after)[::-1]
    return repeated


def _search(min_bytes: int):
    def search(table: pa.Table) -> pa.Table:
        rows = [_unpacked_places(places, n.as_py()) for places, n in zip(table.column("places"), table.column("n"))]
        doc, text, start, size, code = (np.concatenate([row[name] for row in rows]) for name in _PLACES)
        piece = np.repeat(table.column("piece").to_numpy(), table.column("n").to_numpy())
        if table.column("bucket")[0].as_py() < 0:
            return pa.table({"piece": piece, "text": text, "start": start, "end": start + size})
        data = np.concatenate([_unpacked(blob, length.as_py()) for blob, length in zip(table.column("data"), table.column("bytes"))])
        bounds = np.cumsum(size, dtype=np.int64) - size
        words = _words(data)
        # Most repeats are whole stretches; of equal ones, only the first document's is sorted.
        whole = _settled(Stretches(words, bounds, size, text, code), doc, min_bytes)
        # An anchor that one document alone holds can't mark a repeated passage.
        order = np.argsort(code, kind="stable")
        firsts = _group_starts(code[order])
        several = np.minimum.reduceat(doc[order], firsts) != np.maximum.reduceat(doc[order], firsts)
        chosen = np.sort(order[np.repeat(several, np.diff(np.r_[firsts, len(order)]))])
        chosen = chosen[~whole[chosen]]
        run, nth = ragged(size[chosen] - min_bytes + 1)
        stretch = chosen[run]
        repeated = starts_repeated(words, bounds[stretch] + nth, doc[stretch], min_bytes)
        before = np.r_[False, repeated[:-1]][: len(nth)] & (nth > 0)
        after = np.r_[repeated[1:], False][: len(nth)] & np.r_[nth[1:] > 0, False][: len(nth)]
        opens, closes = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        where = np.r_[stretch[opens], np.flatnonzero(whole)]
        first, last = np.r_[nth[opens], np.zeros(whole.sum(), int)], np.r_[nth[closes] + min_bytes, size[whole]]
        first, last = (start[where] + first).astype(np.int32), (start[where] + last).astype(np.int32)
        return pa.table({"piece": piece[where], "text": text[where], "start": first, "end": last})

    return search


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins each text's repeated spans and leaves their bytes out."""
    for batch, row, data, bounds in _unpack(batches):
        change = np.zeros(len(data) + 1, np.int64)
        spans = batch.column("spans")[row].values
        if spans is not None and len(spans):
            base = bounds[spans.field("text").to_numpy()]
            np.add.at(change, base + spans.field("start").to_numpy(), 1)
            np.add.at(change, base + spans.field("end").to_numpy(), -1)
        removed = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        opens = np.flatnonzero(removed & (edge[:-1] | ~np.r_[False, removed[:-1]][: len(data)]))
        closes = np.flatnonzero(removed & (edge[1:] | ~np.r_[removed[1:], False][: len(data)])) + 1
        owner = np.searchsorted(bounds, opens, "right") - 1
        merged = pa.StructArray.from_arrays([pa.array((part - bounds[owner]).astype(np.int32)) for part in (opens, closes)], ["start", "end"])
        texts = len(bounds) - 1
        kept_bounds = np.r_[0, np.cumsum(~removed)][bounds].astype(np.int64)
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), texts, [None, pa.py_buffer(kept_bounds), pa.py_buffer(data[~removed])])
        spans_of = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32), merged)
        yield pa.RecordBatch.from_arrays([pa.array(_list(batch, "doc", row)), spans_of, kept.cast(pa.binary())], names=["doc_id", "removed", "kept"])


def _repeated_spans(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """piece, text, start, end of passages that a smaller document holds; they may overlap."""
    anchor_bytes = min(ANCHOR_BYTES, min_bytes)
    total = pieces.agg(F.sum(F.aggregate("size", F.lit(0).cast("long"), lambda total, size: total + size))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def send_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, data, bounds in _unpack(batches):
            found = stretches(data, bounds, min_bytes, anchor_bytes)
            bucket, code, doc = (found.anchor % np.uint64(buckets)).astype(np.int64), _code(found.anchor), _list(batch, "doc", row)[found.text]
            order = np.argsort((bucket << 31) + code, kind="stable")
            anchors = _group_starts(((bucket << 31) + code)[order])
            if len(anchors):
                # The count is negative if several documents of the piece hold the anchor.
                count = np.diff(np.r_[anchors, len(order)]).astype(np.int32)
                count[np.minimum.reduceat(doc[order], anchors) != np.maximum.reduceat(doc[order], anchors)] *= -1
                bucket, code = bucket[order][anchors], code[order][anchors]
                starts = _group_starts(bucket)
                cuts, piece = np.r_[starts, len(code)], np.full(len(starts), batch.column("piece")[row].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[starts]), pa.array(piece), _lists(code, cuts), _lists(count, cuts)], names=["bucket", "piece", "code", "count"]
                )

    def deal_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, data, bounds in _unpack(batches):
            found = stretches(data, bounds, min_bytes, anchor_bytes)
            bucket = (found.anchor % np.uint64(buckets)).astype(np.int64)
            keys, common = _code(found.anchor) + (bucket << 31), _list(batch, "common", row)
            together, crowded = np.flatnonzero(np.isin(keys, common)), np.flatnonzero(np.isin(~keys, common))
            # Each window of a crowded anchor becomes a stretch with itself as the anchor.
            run, nth = ragged(found.size[crowded] - min_bytes + 1)
            opens = found.opens[crowded][run] + nth
            anchor = np.r_[found.anchor[together], _hashes(found.words, opens, min_bytes)]
            text = np.r_[found.text[together], found.text[crowded][run]]
            opens, size = np.r_[found.opens[together], opens], np.r_[found.size[together], np.full(len(opens), min_bytes)]
            sent = Stretches(found.words, opens, size, text, anchor)
            doc, bucket = _list(batch, "doc", row)[text], (anchor % np.uint64(buckets)).astype(np.int64)
            yield _deal(batch.column("piece")[row].as_py(), data, sent, doc, opens - bounds[text], min_bytes, bucket)

    anchors = pieces.mapInArrow(send_anchors, "bucket long, piece long, code array<int>, count array<int>")
    common = anchors.groupBy("bucket").applyInArrow(_common(min_bytes), "piece long, common array<long>")
    common = common.groupBy("piece").agg(F.flatten(F.collect_list("common")).alias("common"))
    dealt = pieces.join(common, "piece").mapInArrow(deal_texts, _DEALT)
    return dealt.groupBy("bucket").applyInArrow(_search(min_bytes), "piece long, text int, start int, end int")


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Takes out of each text every byte that lies in a passage of ``min_bytes`` which a document with a smaller doc_id also holds.

    Returns, for each row of ``docs``, doc_id, ``removed`` (the spans taken out, as start and end in
    bytes of UTF-8) and ``kept`` (the remaining bytes; a character may be cut in two).  Passages
    are looked up in the texts as given, so the first document to hold one keeps it whole.

    A null text counts as empty, and null ids come after all others.  Rows with the same doc_id
    don't count as earlier than each other.  Other columns are ignored, and an empty table gives an empty
    result.  ``min_bytes`` is at least 8.  A text passes through one task whole.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc"), "text")
    pieces = texts.mapInArrow(_pack, "doc array<long>, size array<int>, data binary").withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    spans = _repeated_spans(pieces, min_bytes).groupBy("piece").agg(F.collect_list(F.struct("text", "start", "end")).alias("spans"))
    cut = pieces.join(spans, "piece", "left").mapInArrow(_cut, "doc_id long, removed array<struct<start:int,end:int>>, kept binary")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and a digest of every document without the passages that earlier documents hold."""
    cut = remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + length).alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
