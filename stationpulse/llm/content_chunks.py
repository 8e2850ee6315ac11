"""Repeated passages by content-defined chunking.

A gear hash rolls over each text, and the text is cut where the hash is the least
of its surroundings. Where a cut lies thus depends on the bytes around it alone:
text inserted further up shifts the cuts but does not change them. From every cut
on, a stretch of a passage's least length, up to the next cut, is compared by digest
over the whole corpus; repeated stretches that overlap make a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationpulse.llm.texts import read_texts
from stationpulse.sources.tables import stored

#: One random 32-bit number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
#: Bytes that the hash sums up.
CONTEXT = 16
#: Among so many neighbouring positions there is always a cut.
SPREAD = 48
#: Repeated text counts as a passage from this many bytes on, or as a whole document.
#: Passages of MIN_PASSAGE + CONTEXT + 2 * SPREAD bytes are found wherever they stand.
MIN_PASSAGE = 120
DIGEST = ["digest", "digest2"]


def _slide(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``SPREAD`` neighbouring values."""
    width = 1
    while 2 * width <= SPREAD:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = SPREAD - width
    return pick(values[:-rest], values[rest:]) if rest else values


def cut_points(text: np.ndarray) -> np.ndarray:
    """Where a text given as UTF-8 bytes is cut, its start and end included; never inside a character."""
    if len(text) <= SPREAD:
        return np.array([0, len(text)])
    hashes = GEAR[text]
    width = 1
    while width < CONTEXT:
        hashes[width:] += hashes[:-width] << np.uint32(2 * width)
        width *= 2
    hashes[:-1][(text[1:] & 0xC0) == 0x80] = 0xFFFFFFFF
    # A hash is the least of some window if it equals the greatest of the minima of all windows around it.
    least = _slide(np.maximum, np.pad(_slide(np.minimum, hashes), SPREAD - 1))
    at = np.flatnonzero(hashes == least)
    # Text that repeats itself within a few bytes has the same hash over and over: cut it evenly from its start.
    same = np.append(False, (np.diff(hashes[at]) == 0) & (np.diff(at) < CONTEXT))
    part = (at - np.maximum.accumulate(np.where(same, 0, at))) // CONTEXT
    at = at[~same | (np.diff(part, prepend=0) != 0)] + 1
    return np.concatenate(([0], at[at < len(text)], [len(text)]))


def stretches(text: np.ndarray, min_passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of a text that are compared; together they cover it.

    Each runs from a cut to the first cut at least ``min_passage`` bytes on. A
    shorter text is one stretch.
    """
    cuts = cut_points(text)
    starts = cuts[cuts <= max(len(text) - min_passage, 0)]
    ends = cuts[np.minimum(np.searchsorted(cuts, starts + min_passage), len(cuts) - 1)]
    if ends[-1] < len(text):
        starts, ends = np.append(starts, starts[-1]), np.append(ends, len(text))
    return starts, ends


def stretches_of_texts(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``doc_id, start, size, digest, digest2`` of every stretch, positions in bytes.

    Both digests together have 96 bits. Among 10^13 stretches, as 100 TB of text have, two
    different ones then agree with a chance of less than one in a thousand.
    """

    def run(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                raw = text.as_py().encode()
                starts, ends = stretches(np.frombuffer(raw, np.uint8), min_passage)
                digests = b"".join([xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
                halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
                columns = [
                    pa.repeat(doc_id, len(starts)),
                    pa.array(starts, pa.int32()),
                    pa.array(ends - starts, pa.int32()),
                    pa.array(halves[:, 0].copy()),
                    pa.array(halves[:, 1].astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "size", *DIGEST])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null and text <> ''").select("doc_id", "text")
    return texts.mapInArrow(run, f"doc_id {id_type}, start int, size int, digest long, digest2 int")


def repeated_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``doc_id, start, end, repeated`` of every passage that also stands elsewhere.

    Positions are in bytes of UTF-8. A passage has at least ``min_passage`` bytes or
    is a whole shorter text that equals another one. ``repeated`` counts the
    passage's bytes that occurred before: in a document of smaller id, or further up
    in the same one. Deleting them leaves one copy of everything. Null and empty
    texts have no passages, rows without an id are left out, and rows that share an
    id are treated as one document.
    """
    parts = stretches_of_texts(docs, min_passage)
    copies = (
        parts.groupBy(*DIGEST)
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
        .where("copies > 1")
        .select(*DIGEST, "first")
    )
    # Stored, so that the join can split the rows of a stretch that very many documents share.
    copies = stored(copies, "copies")
    end = F.col("start") + F.col("size")
    later = F.when(F.struct("doc_id", "start") != F.col("first"), end)
    shared = parts.join(copies, DIGEST).select("doc_id", "start", end.alias("end"), later.alias("later"))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    above = in_order.rowsBetween(Window.unboundedPreceding, -1)
    new_bytes = F.col("later") - F.greatest("start", F.max("later").over(above))
    runs = shared.select(
        "*",
        F.when(F.max("end").over(above) >= F.col("start"), 0).otherwise(1).alias("breaks"),
        F.greatest(F.lit(0), new_bytes).alias("repeated"),
    ).withColumn("run", F.sum("breaks").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("repeated").alias("repeated"))
        .drop("run")
    )


def documents_with_repeats(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """One row per document that shares a passage: ``doc_id, n_passages, n_shared, n_repeated, spans``.

    ``n_shared`` counts the bytes that stand elsewhere too, ``n_repeated`` those of
    them that occurred before, and ``spans`` lists the passages in order.
    """
    return repeated_passages(docs, min_passage).groupBy("doc_id").agg(
        F.count("*").alias("n_passages"),
        F.sum(F.col("end") - F.col("start")).alias("n_shared"),
        F.sum("repeated").alias("n_repeated"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the documents table that share passages with others or with themselves."""
    return documents_with_repeats(read_texts(spark, tables_dir, "documents"))
