"""Runnable jobs over the text tables of a folder: each applies one operator to a whole table.

Tables are read from ``<source_dir>/documents.parquet`` and the like. Tokenizer files come from
the folder in the environment variable TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.common import new_folder, table
from retail_marts.llm.decontamination import leaked_items
from retail_marts.llm.embedding_duplicates import embedding_duplicates
from retail_marts.llm.exact_dedup import exact_duplicates
from retail_marts.llm.line_dedup import remove_repeated_lines
from retail_marts.llm.lm_scoring import backoff_scores
from retail_marts.llm.mixing import mix_sources
from retail_marts.llm.near_duplicates import near_duplicates
from retail_marts.llm.quality import fit_quality, quality_scorer
from retail_marts.llm.token_counts import token_counts
from retail_marts.llm.token_files import ids_crc32, read_token_files, write_token_files
from retail_marts.llm.toxicity import fit_toxicity, toxicity_scorer

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MOST_COPIES = 2
CONTEXT_TOKENS = 2048
BYTE_BPE_END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, fixed by its id, for holding labelled rows out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def write_and_digest_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and read them back: doc_id, start, n_tokens, ids_crc32."""
    folder = new_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer or tokenizer_file("byte_bpe_50k.json"), BYTE_BPE_END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents in ORC files, with each document's place and checksum."""
    return write_and_digest_tokens(spark, table(spark, source_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document its group of equal texts and whether it is the one that stays."""
    return exact_duplicates(table(spark, source_dir, "documents"), digest_all=True)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; one third of the ids is held out of training."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(fold(3) != 1)
    score = toxicity_scorer(docs, fit_toxicity(docs, labels))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mix_sources(table(spark, source_dir, "documents"), ["doc_id"], SOURCE_WEIGHTS,
                        MIX_SHARE, MOST_COPIES)
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and whether it is over the context length."""
    return token_counts(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                        CONTEXT_TOKENS)


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document its class of near copies and the number of texts it is similar to."""
    return near_duplicates(table(spark, source_dir, "documents")).drop("text_key")


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their edit distance in words."""
    return leaked_items(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is held out of training."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(fold(5) != 0)
    score = quality_scorer(docs, fit_quality(docs, labels))
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages that occurred in earlier ones."""
    return remove_repeated_lines(table(spark, source_dir, "documents"))


def score_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of each document."""
    return backoff_scores(table(spark, source_dir, "documents"))


def find_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each embedding its number of near copies, their group and whether it is the one that stays."""
    vectors = table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return embedding_duplicates(vectors).withColumnRenamed("id", "vec_id")
