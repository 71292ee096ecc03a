"""Language identification by cross-parsing.

For every language a suffix automaton is built over labelled text.  A text is
cut greedily into phrases, each the longest run that occurs somewhere in the
language's sample.  A sample in the text's own language yields long phrases and
so few of them; the language that needs the fewest, each counted as the bits
that point at a place in its sample, wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.llm.text import documents, string_bytes, text_pieces

# Bounds of the labelled sample: different texts per language, and bytes per
# language, which its texts share evenly.  An automaton has at most two states a byte.
SAMPLE_DOCUMENTS = 150
SAMPLE_BYTES = 60_000

# Texts are parsed in blocks of this many bytes, all blocks side by side.  A
# phrase ends with its block, which costs every language the same.
BLOCK = 256

UNKNOWN = "und"
_SPACE, _PAD = 0, 1


@dataclass
class LanguageModel:
    """``step`` holds, for each state and symbol, the next state, or the inverted
    next state where the symbol breaks the phrase."""

    languages: list[str]
    symbols: np.ndarray  # symbol of each byte
    step: np.ndarray
    roots: np.ndarray  # per language
    bits: np.ndarray  # per language: cost of a phrase


def _normal(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``; state 0 is its start."""
    steps: list[dict[int, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                twin = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = twin
                    state = link[state]
        last = new
    return steps


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model from one sample text per language (small letters)."""
    texts = {lang: text.encode()[:SAMPLE_BYTES] for lang, text in sorted(samples.items())}
    symbols = np.zeros(256, np.uint8)
    letters = [b for b in sorted(set(b"".join(texts.values()))) if b >= 128 or chr(b).isalpha()]
    symbols[letters] = np.arange(2, len(letters) + 2)
    symbols[128:][symbols[128:] == 0] = len(letters) + 2  # bytes of scripts no sample holds
    width = len(letters) + 3
    # States are stored as their row's first cell, so that adding a symbol finds the next one.
    cell = np.int32 if 2 * SAMPLE_BYTES * len(texts) * width < 2**31 else np.int64
    tables, roots, start = [], [], 0
    for text in texts.values():
        coded = symbols[np.frombuffer(text, np.uint8)]
        coded = coded[np.r_[True, (coded[1:] != _SPACE) | (coded[:-1] != _SPACE)]] if len(coded) else coded
        steps = suffix_automaton(coded.tolist())
        first = np.full(width, start, cell)
        for symbol, target in steps[0].items():
            first[symbol] = start + target * width
        table = np.empty((len(steps), width), cell)
        table[:] = ~first
        for state, step in enumerate(steps):
            table[state, list(step)] = [start + target * width for target in step.values()]
        table[:, _PAD] = start
        tables.append(table.ravel())
        roots.append(start)
        start += table.size
    step = np.concatenate(tables) if tables else np.zeros(0, cell)
    bits = np.log2([max(len(text), 2) for text in texts.values()]) if texts else np.zeros(0)
    return LanguageModel(list(texts), symbols, step, np.array(roots, cell), bits)


def count_phrases(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases that each language (column) needs for each text (row)."""
    lengths = np.diff(bounds)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = bounds[owner] + nth * BLOCK
    size = np.minimum(bounds[owner + 1] - start, BLOCK)
    coded = np.concatenate([model.symbols[data], np.full(BLOCK, _PAD, np.uint8)])
    grid = coded[start + np.arange(BLOCK)[:, None]]
    grid[np.arange(BLOCK)[:, None] >= size] = _PAD
    breaks = np.zeros((len(model.languages), len(owner)), np.int32)
    state = np.repeat(model.roots[:, None], len(owner), axis=1)
    sign = 8 * state.itemsize - 1
    for symbols in grid:
        state += symbols
        state = model.step[state]
        broken = state >> sign  # -1 where a phrase ended
        breaks -= broken
        state ^= broken
    phrases = np.zeros((len(lengths), len(model.languages)))
    np.add.at(phrases, owner, breaks.T)
    return phrases + 1


def fit(labelled: DataFrame) -> LanguageModel:
    """A model from ``labelled`` (text, lang).

    The sample is bounded: SAMPLE_DOCUMENTS different texts of each language,
    picked by hash, and a passage from a hashed place in each.  Texts that are equal but for
    case and white space count as one.  Rows without a language or a letter
    teach nothing.
    """
    letters = F.translate(_normal(F.col("text")), " \t\n\v\f\r", "")
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", F.xxhash64(letters).alias("key"))
    first = Window.partitionBy("lang").orderBy("key")
    picked = usable.select("lang", "key").distinct().withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= SAMPLE_DOCUMENTS)
    # One byte of each text's share goes to the space before it.
    share = (F.lit(SAMPLE_BYTES) / F.count("*").over(Window.partitionBy("lang"))).cast("int") - 1
    picked = picked.select("lang", "key", share.alias("share"))
    place = F.pmod("key", F.greatest(F.length("text") - F.col("share"), F.lit(0)) + 1).cast("int") + 1
    passages = (
        usable.join(F.broadcast(picked), ["lang", "key"])
        .groupBy("lang", "key", "share")
        .agg(F.min(_normal(F.substring("text", place, F.col("share")))).alias("text"))
    )
    samples: dict[str, str] = {}
    for row in passages.orderBy("lang", "key").collect():
        samples[row.lang] = samples.get(row.lang, "") + " " + row.text.encode()[: row.share].decode(errors="ignore")
    return build_model(samples)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (any columns, text among them) as ``row``, with lang_pred and score.

    lang_pred is ``und``, with score 0, where the text is null or has no letter,
    or where the model knows no language.  The score tells how much
    dearer the runner-up is, from 0 (a tie, which the first language in
    alphabetical order wins) to 1; with one known language it is 1.
    """
    spark = docs.sparkSession
    row = docs.select(F.struct("*").alias("row"))
    schema = row.select("row").schema.add("lang_pred", "string").add("score", "double")
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_pieces(batches, "normal"):
            texts = batch.column("normal")
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            sure = ~np.asarray(texts.is_null())
            if known.languages and sure.any():
                cost = count_phrases(known, *string_bytes(texts)) * known.bits
                best = cost.argmin(1)
                lowest = cost[np.arange(len(cost)), best]
                cost[np.arange(len(cost)), best] = np.inf
                langs[sure] = np.array(known.languages, object)[best[sure]]
                scores[sure] = (1 - lowest / cost.min(1))[sure]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(langs, pa.string()), pa.array(scores)], names=["row", "lang_pred", "score"]
            )

    text = F.col("row.text")
    return row.select("row", F.when(has_letter(text), _normal(text)).alias("normal")).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash of the id, is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out).select("text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
