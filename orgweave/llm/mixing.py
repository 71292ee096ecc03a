"""Mixes sources to target weights, measured in words.

Every source gets a target.  Its documents are taken in a random order that
depends on the document alone: whole passes over the source first, then one
last pass that stops exactly at the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.running import running_total
from orgweave.llm.text import documents, word_count
from orgweave.session import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2

# The table of cuts has one row per source; up to this many it is broadcast
# (well under 100 MB), beyond that it is joined by shuffle.
BROADCAST_SOURCES = 200_000


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_passes: int) -> DataFrame:
    """source_key, source_size and target for every source in ``sizes`` (source_key, source_size).

    Weights go round the sources in the order of their keys.  Targets are
    proportional to weight and add up to ``share`` of all words, but none is
    above ``most_passes`` times its source: what a full source can't take is
    shared out again among the others.  Each time round only two sums reach
    the driver.
    """
    ranked = running_total(sizes, [], ["source_key"], F.lit(1).cast("long"), "rank")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = ranked.select(
        "source_key",
        "source_size",
        (F.col("source_size") * float(most_passes)).alias("cap"),
        F.get(cycle, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
    ).checkpoint()
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        is_full = F.col("cap") <= F.col("weight") * level
        now_full, held, open_weight = ranked.agg(
            F.count_if(is_full),
            F.coalesce(F.sum(F.when(is_full, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
        ).first()
        if now_full == full or not open_weight:
            break
        full, level = now_full, (total - held) / open_weight
    return ranked.select(
        "source_key", "source_size", F.least("cap", F.col("weight") * level).alias("target")
    )


def _draw() -> Column:
    """The document's place in the random order: a hash of its id and text."""
    return F.xxhash64(F.lit("mix"), "row.doc_id", "row.text")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """Every document with what the mix takes of it.

    Returns ``row`` (the document's own columns as a struct, so that no name
    can clash), size (its words), source_size, target, passes (how often the
    whole text is taken) and rest (words of one more, last copy; below size
    only where the budget ends inside the text).  Over a source, passes * size
    + rest adds up to its target but for rounding.

    A null text has no words.  Documents without a source form one source,
    the last.  Repeated rows share one place in the order, and split what is
    left of the budget there.  Empty tables give an empty result.
    """
    shared_dir(docs.sparkSession)
    source = F.col("row.source")
    sized = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source)).alias("source_key"),
        word_count(F.col("row.text")).alias("size"),
        _draw().alias("draw"),
    )
    places = sized.groupBy("source_key", "draw").agg(F.sum("size").alias("words"))
    ordered = running_total(places, ["source_key"], ["draw"], F.col("words"), "before").checkpoint()
    sizes = ordered.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    budget = source_targets(sizes, weights, share, most_passes).withColumns(
        {"passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)}
    )
    budget = budget.withColumn(
        "last", F.greatest(F.lit(0), F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    ).checkpoint()
    few_sources = budget.count() <= BROADCAST_SOURCES
    budgets = budget.select("source_key", "last")
    # The place where the last pass ends: its draw, its words and how many of them are still taken.
    ends = (
        ordered.join(F.broadcast(budgets) if few_sources else budgets, "source_key")
        .where((F.col("before") < F.col("last")) & (F.col("before") + F.col("words") >= F.col("last")))
        .select("source_key", F.col("draw").alias("end"), F.col("words").alias("end_words"), (F.col("last") - F.col("before")).alias("end_takes"))
    )
    cuts = budget.join(ends, "source_key", "left").checkpoint()
    if few_sources:
        cuts = F.broadcast(cuts)
    rest = (
        F.when(F.col("draw") < F.col("end"), F.col("size"))
        .when(F.col("draw") == F.col("end"), F.round(F.col("end_takes") * F.col("size") / F.col("end_words")).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )
    return sized.join(cuts, "source_key").select(
        "row", "size", "source_size", "target", F.col("passes").cast("long").alias("passes"), rest.alias("rest")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.col("rest")).alias("taken"),
        "passes",
        "rest",
    )
