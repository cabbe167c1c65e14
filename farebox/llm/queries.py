"""Jobs ``job(spark, data_dir)`` over a folder with ``documents``, ``embeddings`` and ``labels`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    clustering, language_model, mixing, near_duplicates, neighbours, packing, quality, quality_rules, repeats, sequence_files, token_counts,
)
from farebox.llm.shared import stored

SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than one training sequence."""
    counts = token_counts.count_tokens(documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of 150% of all words, its sources weighted 5, 2, 1 in turn and repeated twice at most."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    plan = mixing.mixing_plan(docs, [5.0, 2.0, 1.0], share=1.5, max_epochs=2.0)
    taken = mixing.copies_taken(docs, plan).select("doc_id", "source", "copies", mixing.word_count("text").alias("size"))
    own = plan.select(F.col("source").alias("_source"), "source_size", "target")
    return (taken.join(own, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens to sequence files, and list where each document lies, as read back from them."""
    docs = documents(spark, data_dir)
    parts = sequence_files.write_sequences(docs, vocabulary("byte_bpe_50k.json"), end_id=2, length=SEQUENCE_TOKENS)
    return sequence_files.read_documents(parts)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or of each piece of a long one, in sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), vocabulary("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = stored(neighbours.usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "vectors")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability to be junk or toxic, and whether it stays."""
    scored = quality.classify(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), keep=["doc_id"])
    return scored.select("doc_id", "rejection", (F.col("rejection") <= 0.5).alias("keep"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them; the others are held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).withColumn("held_out", held_out)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and how many different texts are similar to its own."""
    return near_duplicates.near_duplicates(documents(spark, data_dir)).select("doc_id", "class_id", "n_links", "n_copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats strings of 100 bytes from earlier ones, and a digest of what is left."""
    found = repeats.remove_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all whole embeddings of 64 components, after ten rounds of k-means in whole numbers."""
    vectors = clustering.integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), size=64)
    return clustering.clusters(vectors, k=8, rounds=10, seed=3)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document is made of, the quality rules it breaks, and whether it stays.

    Texts of fewer than 50 words, and those that repeat themselves in more than half of their words, fail before any other rule counts.
    """
    found = documents(spark, data_dir).select("doc_id", quality_rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    counts = {c: F.col(c) for c in found.columns if c != "doc_id"}
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words").cast("long") > 50 * F.col("n_words").cast("long"))
    judged = found.withColumns({"base_failed": base_failed, "broken_rules": quality_rules.failed_rules(counts)})
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col(c).cast("long").alias(c) for c in shown), "base_failed",
                         (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")
