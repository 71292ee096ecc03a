"""Byte-level BPE encoding and decoding with an existing vocabulary.

Texts are cut into chunks of white space and what follows it; each distinct
chunk is encoded once and then looked up.  The words of new chunks are merged
together: the symbols of all of them lie in one flat array, and each round finds
every neighbouring pair's rank by binary search over the sorted pairs of the
merge table and applies each word's lowest one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from orgweave.llm.text import documents, filled, ragged, text_pieces

VOCABULARY_FILE = "byte_bpe_50k.json"

# Contractions, letters, digits and other signs, each with a leading space if
# there is one, and white space (but for the space that leads the next word).
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)

# White space and the signs up to the next.  No word reaches over the end of a
# chunk, as white space after another sign always begins a word.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK_PATTERN = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")

# Distinct chunks a Python worker remembers before it starts anew.
REMEMBERED_CHUNKS = 500_000

_NO_RANK = np.int64(2**62)


@dataclass
class Vocabulary:
    """Merge table and token bytes of a byte-level BPE vocabulary."""

    tokens: list[bytes]  # by id
    special: dict[str, int]
    byte_ids: np.ndarray
    pairs: np.ndarray  # left id * number of ids + right id, ascending
    ranks: np.ndarray  # of these pairs
    merged: np.ndarray  # id of each rank's result


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself where it prints, else the next from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(0x100 + n): b for n, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file in JSON with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids = stored["model"]["vocab"]
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    count = max([*ids.values(), *special.values()]) + 1
    alphabet = byte_alphabet()
    tokens = [b""] * count
    for token, number in ids.items():
        tokens[number] = bytes(alphabet[c] for c in token)
    for token, number in special.items():
        tokens[number] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    pairs = np.array([ids[left] * count + ids[right] for left, right in merges], np.int64)
    order = np.argsort(pairs)
    byte_ids = np.zeros(256, np.int64)
    for char, byte in alphabet.items():
        byte_ids[byte] = ids[char]
    merged = np.array([ids[left + right] for left, right in merges], np.int64)
    return Vocabulary(tokens, special, byte_ids, pairs[order], order.astype(np.int64), merged)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and each word's number of ids."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        pairs = symbols[:-1] * len(vocabulary.tokens) + symbols[1:]
        found = np.minimum(np.searchsorted(vocabulary.pairs, pairs), len(vocabulary.pairs) - 1)
        known = (vocabulary.pairs[found] == pairs) & (owner[:-1] == owner[1:])
        ranks = np.append(np.where(known, vocabulary.ranks[found], _NO_RANK), _NO_RANK)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
        finished = lowest == _NO_RANK
        if finished.any():
            done.append((owner[finished], symbols[finished]))
            going = ~finished
            owner, symbols, ranks, lowest = owner[going], symbols[going], ranks[going], lowest[going]
        merge = ranks == lowest
        # Of overlapping pairs (a symbol three or more times in a row) every other one merges, from the left.
        at = np.flatnonzero(merge)
        run_start = np.diff(at, prepend=-2) > 1
        place = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
        at = at[place % 2 == 0]
        symbols[at] = vocabulary.merged[ranks[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        owner, symbols = owner[keep], symbols[keep]
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    owner, symbols = map(np.concatenate, zip(*done))
    return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class _Numbers(dict):
    """Numbers keys as they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Encoder:
    """Encodes texts and remembers the chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = "|".join(map(re.escape, vocabulary.special))
        self._special = re.compile(f"({special})") if special else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = self.starts = self.lengths = np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encodes the chunks that were looked up for the first time."""
        new, self.numbers.new = self.numbers.new, []
        special = self.vocabulary.special
        words = [[] if chunk in special else WORD_PATTERN.findall(chunk) for chunk in new]
        ids, sizes = merge_words([word.encode() for chunk in words for word in chunk], self.vocabulary)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, words)])]
        lengths = np.diff(ends)
        named = [place for place, chunk in enumerate(new) if chunk in special]
        ids = np.insert(ids, ends[named], [special[new[place]] for place in named])
        lengths[named] = 1
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)

    def chunks(self, text: str) -> list[str]:
        """The text's chunks; the name of a special token is one of its own."""
        if self._special is None or not self._special.search(text):
            return CHUNK_PATTERN.findall(text)
        parts = self._special.split(text)
        return [c for part in parts for c in ([part] if part in self.vocabulary.special else CHUNK_PATTERN.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text's ids."""
        if len(self.numbers) > REMEMBERED_CHUNKS:
            self._forget()
        chunks = [self.chunks(text) for text in texts]
        bounds = np.cumsum([0, *map(len, chunks)])
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(chunks)), np.int64, bounds[-1])
        if self.numbers.new:
            self._learn()
        lengths = self.lengths[numbers]
        run, nth = ragged(lengths)
        ids = self.ids[self.starts[numbers][run] + nth]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of the ids; bytes that are not valid UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False) -> DataFrame:
    """``docs`` (any columns, text among them) as ``row``, with the text's ids.

    ``with_decoded`` adds a column decoded: the ids turned back into text.  A
    null or empty text has an empty list of ids.  A special token's name inside a text
    becomes that token.
    """
    row = docs.select(F.struct("*").alias("row"), filled().alias("text"))
    schema = row.select("row").schema.add("ids", ArrayType(IntegerType()))
    if with_decoded:
        schema = schema.add("decoded", "string")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in text_pieces(batches):
            ids, bounds = encoder.encode(batch.column("text").to_pylist())
            columns = {
                "row": batch.column("row"),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
            }
            if with_decoded:
                listed = ids.tolist()
                columns["decoded"] = pa.array(
                    [decode(listed[start:end], encoder.vocabulary) for start, end in zip(bounds, bounds[1:])], pa.string()
                )
            yield pa.RecordBatch.from_pydict(columns)

    return row.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (any columns, ids among them) as ``row``, with the text of the ids; null ids give null."""
    row = encoded.select(F.struct("*").alias("row"), "ids")
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [None if ids is None else decode(ids, shared.value) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "decoded": pa.array(decoded, pa.string())})

    return row.mapInArrow(texts, row.select("row").schema.add("decoded", "string"))


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    vocabulary = load_vocabulary(tokenizer_file(tokenizer_dir))
    docs = documents(spark, data_dir).select("doc_id", "text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_texts(docs, vocabulary, with_decoded=True).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
