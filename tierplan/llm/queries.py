"""Each text operator applied to the tables of one data folder.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``: ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding). The packing query reads its vocabulary from
the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.llm import (
    centroids,
    extraction,
    language_model,
    line_dedup,
    near_duplicates,
    neighbour_graph,
    packing,
    quality,
    substring_dedup,
    topk,
    toxicity,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(doc_id: Column) -> Column:
    """The fold (0 to 4) of a document, by a checksum of its id; 2 for a missing id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)), F.lit(2))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 0 are held out."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(fold(F.col("doc_id")) != 0)
    model = toxicity.fit_toxicity(toxicity.labelled_sample(documents, labels))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that repeat in the corpus."""
    return substring_dedup.remove_repeated_passages(read(spark, folder, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all document pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), default_tokenizer())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth one."""
    vectors = topk.quantised(read(spark, folder, "embeddings"))
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = extraction.extract_main_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, and whether the current policy keeps it."""
    ledger = quality.measure(read(spark, folder, "documents"))
    judged = quality.apply_policy(quality.apply_policy(ledger, 1, "sound"), 2)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(*columns, (~F.col("sound")).alias("base_failed"), "kept", "failures")


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat others, exactly or nearly."""
    return line_dedup.dedupe_lines(read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from all folds but fold 1."""
    documents = read(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id")) == 1)
    model = language_model.fit_language_model(documents.where("NOT held_out"))
    return language_model.score_texts(documents, model, ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the vectors with 64 components, each a multiple of 1/64."""
    vectors = topk.quantised(read(spark, folder, "embeddings"), scale=64).where(F.size("vector") == 64)
    return centroids.cluster_vectors(vectors, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))


def linked_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors that a walk through the neighbour graph finds for every twentieth one."""
    found = read(spark, folder, "embeddings").where(topk.usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = found.where(F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"))
    graph = neighbour_graph.neighbour_graph(vectors, k=20)
    return neighbour_graph.search_graph(graph, vectors.where("vec_id % 20 = 0"), k=20)
