"""Exact duplicates by progressive refinement, in DataFrame operations only.

Three passes narrow down which texts can have a copy: those whose length occurs twice, of these
those whose length and beginning occur twice, and only of these the full content is hashed.
Between passes the keys seen twice travel as one bitmap of fixed size (``SLOTS`` bits), which is
broadcast and tested where the text is read. So no text is shuffled, and a length or beginning
that most rows share costs nothing extra. Two keys can share a bit; that only makes a text go on
to the next pass.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, whole_text
from retail_marts.operators.hotkeys import left_join_hot

SLOTS = 1 << 25  # 4 MB
BEGINNING = 64  # characters
_PER_BITMAP = 32768  # bits of one bitmap value


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def _keep_repeated(texts: DataFrame, slot: Column) -> DataFrame:
    """Mark rows (``open``) as closed whose key no other open row can share."""
    number = F.shiftright("slot", 15)
    twice = (texts.where("open").select(slot.alias("slot")).groupBy("slot").count().where("count > 1")
             .groupBy(number.alias("number"))
             .agg(F.expr(f"bitmap_construct_agg(slot % {_PER_BITMAP})").alias("bits")))
    slotted = texts.withColumn("slot", slot)
    byte = F.conv(F.hex(F.expr(f"substring(bits, int(slot % {_PER_BITMAP} div 8) + 1, 1)")), 16, 10)
    is_set = F.expr("shiftright(byte, int(slot % 8)) & 1").cast("boolean")
    return (slotted.withColumn("number", number).join(F.broadcast(twice), "number", "left")
            .withColumn("byte", byte.cast("int"))
            .withColumn("open", F.col("open") & F.coalesce(is_set, F.lit(False)))
            .drop("slot", "number", "bits", "byte"))


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with the
    largest doc_id of a group stays; a row without an id stays only if the whole group has none.
    Exactly one row of a group has ``kept``, also when rows with the same id repeat.
    ``text_sha256`` (of the lower-cased text in UTF-8) is null for texts that were ruled out
    before their content was hashed, unless ``digest_all`` asks for it.
    """
    text = docs.select("doc_id", whole_text().alias("text"), F.lit(True).alias("open"))
    length = F.octet_length("text")
    by_length = _keep_repeated(text, _slot(length))
    by_beginning = _keep_repeated(
        by_length, _slot(length, fold_ascii_case(F.substring("text", 1, BEGINNING))))
    full = F.sha2(fold_ascii_case(F.col("text")), 256)
    hashed = stored(by_beginning.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        (full if digest_all else F.when(F.col("open"), full)).alias("text_sha256"),
        F.when(F.col("open"), F.unhex(full)).alias("content")))
    groups = (hashed.where("content IS NOT NULL").groupBy("content")
              .agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("doc_id", "row")).alias("keep")))
    single = F.col("rows").isNull()
    return left_join_hot(hashed, groups, ["content"]).select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("keep.row") == F.col("row"))).alias("kept"),
        "text_sha256")
