"""Corpus preparation from raw documents to token files.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps, with the columns
they came with. Between stages the documents are written as Parquet to the shared checkpoint
folder and read back, so a lost executor never costs more than the running stage. The last stage
writes the token files and returns their digest.

Documents without an id, without text or with columns of any further name pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import queries
from retail_marts.llm.common import new_folder, table, whole_text
from retail_marts.llm.decontamination import item_finder
from retail_marts.llm.mixing import mix_sources
from retail_marts.llm.near_duplicates import is_blank, near_duplicates
from retail_marts.llm.toxicity import fit_toxicity, toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit. Learns from the labels in ``source_dir``."""
    model = fit_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return docs.where(toxicity_scorer(docs, model)("text") < queries.TOXIC_FROM)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the lowest id. Repeated rows count once.

    Blank texts have no copies, so all their rows stay. Merging the repeated rows deals the documents
    by key, and those that go are left out where they then lie, so whole texts are shuffled once.
    """
    goes = (near_duplicates(docs).groupBy("doc_id", "text_key").agg(F.max("kept").alias("stays")).where("NOT stays")
            .select(F.struct("doc_id", "text_key", F.lit(None).cast("long").alias("own")).alias("key")))
    own = F.when(is_blank(whole_text()), F.monotonically_increasing_id())
    key = F.struct("doc_id", F.unhex(F.md5(whole_text())).alias("text_key"), own.alias("own"))
    rows = docs.select(F.struct("*").alias("document"), key.alias("key")).dropDuplicates(["key"])
    return rows.join(goes, "key", "left_anti").select("document.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = item_finder(table(spark, source_dir, "benchmark"))
    return docs.where(F.size(found("text")) == 0)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    mixed = mix_sources(docs, docs.columns, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_COPIES)
    return (mixed.where("copies > 0").select("row", F.explode(F.expr("array_repeat(0, int(copies))")))
            .select("row.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of all documents; returns each one's place, length and checksum."""
    return queries.write_and_digest_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_leaked),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name)
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
