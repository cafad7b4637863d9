"""A training corpus from raw documents: drop toxic and low-quality texts and near-duplicates, then pack.

Each stage is written as Parquet and read again by the next, so a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import tokenizer_path
from martlet.llm.packing import pack_documents
from martlet.llm.quality import drop_low_quality, likeness_model
from martlet.llm.simhash import drop_near_duplicates
from martlet.llm.toxicity import drop_toxic, labelled_rows, train_toxicity
from martlet.session import materialize
from martlet.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression-distance classifier, learnt from two thirds of the labels, does not reject."""
    labels = load_table(spark, sf_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return drop_toxic(docs, train_toxicity(labelled_rows(docs, labels, "toxic")))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep the word rules and resemble trusted text."""
    trusted = load_table(spark, sf_dir, "labels").where("quality = 1")
    return drop_low_quality(docs, likeness_model(docs, trusted))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all remaining documents in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 4096, end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near-duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
