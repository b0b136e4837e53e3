"""Turns a table of raw documents into packed training sequences.

Each stage reads what the one before it wrote: toxic documents go, one document
of each near-duplicate group stays, passages that earlier documents hold are
cut out, secrets are masked, and what is left is packed. All stages but the
last return the columns of the documents table, whatever others it has.

A null text is handled like an empty one and stays null. An empty table gives
an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import packing, secret_scan, simhash, substrings, toxicity
from tidemill.session import scratch_path, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a grammar learned from the ``labels`` table does not reject; ids play no part in it."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose fingerprints link: that of smallest id, a null one counting as the largest.

    Rows are told apart by a stored key, so one also stays of those that share
    an id or have none. Texts without words form one group.
    """
    path = scratch_path(spark, "keyed-rows")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.col("row.doc_id").isNull().alias("none"), F.col("row.doc_id").alias("id"), "key")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), F.col("row.text").alias("text")))
    copies = groups.where("doc_id.key <> component_id.key").select("doc_id.key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that are found earlier; other texts stay as they are.

    Rows without an id come last. Rows that share one are versions of one document.
    """
    done = substrings.without_repeats(docs, carry=docs.columns)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("carried.text"))
    values = {"text": text, "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("carried.n_chars"))}
    return done.select(*(values.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret; texts without one stay as they are, and ids play no part."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = secret_scan.scan(rows, secret_scan.train(*secret_scan.samples(docs)))
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    values = {"text": F.col("text"), "n_chars": n_chars}
    return masked.select(*(values.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 4096 tokens; the tokenizer is read from the folder TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, storing each result in the shared scratch folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
