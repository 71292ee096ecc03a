"""Turns raw documents into encoded training text.

Each stage takes the documents that the one before it kept:

1. language: drops texts without a letter, and fills in missing language
   labels where there are labelled texts to learn from;
2. exact copies: keeps one row of texts that are equal but for white space;
3. near copies: keeps one document of each group of similar texts;
4. mixing: repeats or leaves out documents until sources have their target weights;
5. encoding: adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.bpe import encode_texts, load_vocabulary, tokenizer_file
from orgweave.llm.exact_dedup import find_copies, text_sha256
from orgweave.llm.language import UNKNOWN, fit, has_letter, identify
from orgweave.llm.mixing import mix_sources
from orgweave.llm.near_dedup import near_duplicates
from orgweave.session import run_dir


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter; a null lang takes the predicted one, if any language is labelled to learn from."""
    found = identify(docs.where(has_letter(F.col("text"))), fit(docs.select("text", "lang")))
    predicted = F.nullif("lang_pred", F.lit(UNKNOWN))
    return found.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, also where a row itself is repeated."""
    marks = find_copies(docs).where("kept").select("doc_id", "text_sha256", (F.col("group_size") > 1).alias("copied")).distinct()
    marks = marks.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256"), "copied")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (text_sha256(F.col("text")) == F.col("kept_sha256"))
    kept = docs.join(marks, same)
    repeated = kept.where("copied").dropDuplicates(["kept_id", "kept_sha256"])
    return kept.where("NOT copied").unionByName(repeated).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of similar texts."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents only: the one in which a source's budget ends stays if at least half of it fits."""
    last = F.when((F.col("rest") > 0) & (F.col("rest") * 2 >= F.col("size")), 1).otherwise(0)
    copies = (F.col("passes") + last).cast("int")
    mixed = mix_sources(docs).select("row", F.explode(F.array_repeat(F.lit(0), copies)))
    return mixed.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token_ids and n_tokens; replaces columns of these names."""
    encoded = encode_texts(docs, load_vocabulary(tokenizer_file()))
    return encoded.select("row.*", F.col("ids").alias("_ids")).withColumns(
        {"token_ids": F.col("_ids"), "n_tokens": F.size("_ids").cast("long")}
    ).drop("_ids")


STAGES = [
    ("language", label_languages),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next stage reads it."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
