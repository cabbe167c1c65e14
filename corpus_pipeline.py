"""From raw documents to training sequences: classify, drop near duplicates, cut repeats, mix sources, pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import mixing, near_duplicates, packing, quality, repeats
from farebox.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for neither junk nor toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.without_rejected(docs, labels)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 100 bytes and more that occur earlier; ``n_chars`` follows the text."""
    size = F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))
    return repeats.without_repeats(docs).withColumn("n_chars", size)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources, weighted 5, 2, 1 in turn, make up 150% of all words."""
    return mixing.mixed_documents(docs, mixing.mixing_plan(docs, [5.0, 2.0, 1.0], share=1.5, max_epochs=2.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary, end_id=0, capacity=2048), 2048)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``, each written to the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{i + 1}")
    return docs
