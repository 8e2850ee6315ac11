"""Exact duplicates by an extendible-hash index of whole texts in the shared folder.

A text's key is a 64-bit hash, and its leading bits choose a slot of the directory.
The directory starts as one bucket and doubles its depth wherever a bucket holds too
many rows, until each bucket fits one task. Copies of one text cannot be split by
depth; their bucket overflows into pages. The task that owns a bucket sorts it by key
and text, so texts whose keys collide stand side by side as a chain, told apart by
their bytes. Pages of one text are put together by one row from each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationpulse.llm.texts import read_texts
from stationpulse.sources.tables import stored

#: Rows of a bucket that one task sorts together.
BUCKET_ROWS = 20_000
#: Deepest directory; it has at most 2 ** 20 slots of three numbers each.
MAX_DEPTH = 20


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def directory(slots: DataFrame, depth: int, bucket_rows: int) -> DataFrame:
    """``slot, depth, pages`` from the number of rows ``n`` of each slot at full ``depth``.

    A slot belongs to the shallowest bucket on its path that holds at most
    ``bucket_rows`` rows. If none does, the slot is a bucket of several pages.
    """
    levels = slots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    bucket = Window.partitionBy("level", F.expr(f"shiftright(slot, {depth} - level)"))
    fits = F.when(F.sum("n").over(bucket) <= bucket_rows, F.col("level"))
    chosen = levels.withColumn("fits", fits).groupBy("slot").agg(F.min("fits").alias("fits"), F.max("n").alias("n"))
    pages = F.when(F.col("fits").isNull(), F.ceil(F.col("n") / bucket_rows)).otherwise(1)
    return chosen.select("slot", F.coalesce("fits", F.lit(depth)).alias("depth"), pages.alias("pages"))


def build_index(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write the index of ``docs`` to the shared folder: one row per document, bucket by bucket.

    ``place`` numbers the copies of a text within its page, largest ``doc_id`` first;
    ``page_keep`` and ``page_size`` are that id and the number of copies there.
    """
    rows = docs.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(rows, 1) / bucket_rows))) + 4)
    bucket_rows = max(bucket_rows, 16 * rows >> MAX_DEPTH)
    text = lower_ascii(F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text"))
    keyed = keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - depth))
    slots = stored(keyed.groupBy("slot").agg(F.count("*").alias("n")), "index-slots")
    # The directory has at most 2 ** MAX_DEPTH rows, whatever the number of documents.
    placed = keyed.join(F.broadcast(directory(slots, depth, bucket_rows)), "slot").select(
        "doc_id", "text", "key", "depth", "pages",
        F.expr(f"shiftright(slot, {depth} - depth)").alias("bucket"),
        F.pmod(F.xxhash64("doc_id"), "pages").alias("page"),
    )
    owned = ["depth", "bucket", "page"]
    copies = Window.partitionBy(*owned, "key", "text")
    indexed = placed.repartition(*owned).select(
        "doc_id", "key", *owned, "pages", F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(copies.orderBy(F.desc_nulls_last("doc_id"))).alias("place"),
        F.max("doc_id").over(copies).alias("page_keep"),
        F.count("*").over(copies).alias("page_size"),
    )
    return stored(indexed, "text-index")


def exact_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z; a null text counts
    as empty. Of equal texts the row of the largest ``doc_id`` stays, one of them if
    the id repeats. Rows without an id count, and stay only if their whole group has none.
    """
    index = build_index(docs, bucket_rows)
    text = Window.partitionBy("key", "text_sha256")
    pages = index.where("pages > 1 and place = 1").select(
        "key", "text_sha256", "page",
        F.max("page_keep").over(text).alias("keep_id"), F.sum("page_size").over(text).alias("group_size"),
    )
    single = index.where("pages = 1").withColumns({"keep_id": F.col("page_keep"), "group_size": F.col("page_size")})
    # A page has one row here for each of its texts, so no text's copies meet in one task.
    paged = index.where("pages > 1").join(pages, ["key", "text_sha256", "page"])
    kept = (F.col("place") == 1) & F.col("page_keep").eqNullSafe(F.col("keep_id"))
    return single.unionByName(paged).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(read_texts(spark, tables_dir, "documents"))
