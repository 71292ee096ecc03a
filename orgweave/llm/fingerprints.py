"""Fingerprints of texts from closed syncmers.

A text is read as a row of symbols: its words, and in unspaced runs of more than
SYMBOL_CHARS characters the PIECE_CHARS characters from each place on.  A run of RUN symbols is an anchor when the smallest symbol hash
in it stands at its first or last place.  Whether a run is an anchor depends on the run
alone, so that an edit leaves all anchors outside it as they were.

Anchors that two texts share at the same distance from each other are passages
that they have in common.  The fingerprint, a digest for quick comparison, keeps
the SIZE smallest anchor hashes, which estimate how large a part of their anchors
two texts share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYMBOL_CHARS = 16
PIECE_CHARS = 3
RUN = 5
SIZE = 64
_DIGITS = 8

# Anchors of equal text are less than RUN places apart; a passage goes on over a small edit of this many.
GAP = 20

_WORD = rf"(?<!\S)\S{{1,{SYMBOL_CHARS}}}+(?!\S)"
_SYMBOL = rf"(?=({_WORD}|\S{{1,{PIECE_CHARS}}}))(?:{_WORD}|\S)"


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """The text's anchors in order, as an array of (place, hash); place counts symbols from 0.

    A text with fewer than RUN symbols is one anchor as a whole; a null text, or one
    without words, has none.
    """
    symbols = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SYMBOL), 1)

    def select(hashes: Column) -> Column:
        def run_at(place: Column) -> Column:
            run = [F.get(hashes, place + n) for n in range(RUN)]
            at_edge = reduce(lambda found, inner: found & (F.least(run[0], run[-1]) <= inner), run[1:-1], F.lit(True))
            return F.when(at_edge, F.struct(place.alias("place"), F.xxhash64(*run).alias("hash")))

        whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(hashes).alias("hash")))
        return (
            F.when(F.size(hashes) >= RUN, F.filter(F.transform(F.sequence(F.lit(0), F.size(hashes) - RUN), run_at), F.isnotnull))
            .when(F.size(hashes) > 0, whole)
            .otherwise(F.slice(whole, 1, 0))
        )

    return _with(F.transform(symbols, lambda symbol: F.xxhash64(symbol)), select)


def shared_passages(one: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Passages that the texts of ``one`` and ``other`` with equal ``keys`` have in common.

    Both hold ``keys``, which tell their rows apart, and ``anchors``.  Returns
    keys, place and other_place (where the passage begins in each text), length (in
    symbols) and n_anchors.  Where an anchor is repeated, its first place in one text is matched
    with its first in the other, the second with the second, and so on.
    """

    def listed(texts: DataFrame, place: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*keys, "hash").orderBy(place))
        return texts.select(*keys, F.inline("anchors").alias(place, "hash")).withColumn("nth", nth)

    offset = F.col("other_place") - F.col("place")
    found = listed(one, "place").join(listed(other, "other_place"), [*keys, "hash", "nth"]).withColumn("offset", offset)
    along = Window.partitionBy(*keys, "offset").orderBy("place")
    begins = F.coalesce(F.col("place") - F.lag("place").over(along) > GAP, F.lit(True))
    numbered = found.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(along))
    return numbered.groupBy(*keys, "offset", "passage").agg(
        F.min("place").alias("place"),
        F.min("other_place").alias("other_place"),
        (F.max("place") - F.min("place") + RUN).alias("length"),
        F.count("*").alias("n_anchors"),
    ).drop("offset", "passage")


def fingerprint(found: Column) -> Column:
    """The smallest hashes of a text's anchors, ascending, as hexadecimal digits; equal texts have equal ones."""
    high = F.transform(found, lambda anchor: F.shiftrightunsigned(anchor["hash"], 32))
    smallest = F.slice(F.sort_array(F.array_distinct(high)), 1, SIZE)
    return F.array_join(F.transform(smallest, lambda value: F.lpad(F.hex(value), _DIGITS, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of anchors that two fingerprints' texts have in common, 0 to 1.

    Equal fingerprints, two empty ones included, give 1; a null one gives null.
    """
    parts = [F.regexp_extract_all(side, F.lit(f".{{{_DIGITS}}}"), 0) for side in (one, other)]
    smallest = F.slice(F.sort_array(F.array_union(*parts)), 1, SIZE)
    common = F.size(F.array_intersect(smallest, F.array_intersect(*parts)))
    return F.when(one == other, 1.0).otherwise(common / F.greatest(F.size(smallest), F.lit(1)))
