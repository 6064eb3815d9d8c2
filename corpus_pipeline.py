"""From raw documents to token ids: five stages, each over all documents that the one before kept.

Toxic documents go, then all but one of each group of near-duplicates, then passages that an earlier document
holds, then documents that hold benchmark items.  What is left is encoded.  Every stage is written as
Parquet and read again, so a stage that fails starts from the last one's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.piece_encoding import MODEL_FILE, encode_documents
from ledgerlake.llm.repeated_passages import drop_repeated_passages
from ledgerlake.llm.toxicity import drop_toxic, fit_toxicity_model
from ledgerlake.session import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity_model(docs, labels, ["quality", "toxic"]))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles overlap by 80 %."""
    kept = near_duplicates(docs, width=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings of earlier ones; ``n_chars`` follows the text."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and what they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
