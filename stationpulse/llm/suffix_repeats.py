"""Remove byte strings that repeat anywhere in a corpus, by comparing cells of strings.

Comparing every string of 200 bytes is out of reach, so neighbouring ones are compared together:

1. In each text, content elects positions: every 200-byte string elects exactly one of
   its own, the same wherever it stands. All strings that elect the same position form a cell.
2. Cells are grouped by two hashes: of the bytes that all their strings share, and of
   the bytes that any of them covers. If the latter repeat, all strings of the cell do;
   if the former do not, none does.
3. Only cells between the two are divided into narrower ones and grouped again, until
   a cell is a single string.

No text is compared with another, and a passage that stands in many texts costs each of
them a few rows. The result is exact unless hashes collide: 128 bits tell single strings
apart, 64 bits the common part of wider cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.texts import read_texts
from stationpulse.sources.tables import stored

REPEAT_BYTES = 200
#: A string elects one of its first ``ELECTED`` positions: the one with the least hash of the next ``GRAM`` bytes.
ELECTED, GRAM = 150, 16
#: Strings per cell when an undecided cell is divided; the last makes each string a cell.
CELL_WIDTHS = (16, 1)
CELL = "row long, at int, low int, high int, core long, whole long"


def elect_starts(text: np.ndarray, length: int = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Elected positions of a text, each with the first and last start of the strings that elect it."""
    starts = len(text) - length + 1
    if starts <= 0:
        return (np.empty(0, np.int64),) * 3
    gram = text.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:
        gram = gram[:-width] * np.uint64(0x9E3779B97F4A7C15) + gram[width:]
        gram ^= gram >> np.uint64(29)
        width *= 2
    # Hash above, position below: the minimum is the least hash, of equal ones the first.
    least = gram * np.uint64(0xBF58476D1CE4E5B9) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= ELECTED:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = ELECTED - width
    least = np.minimum(least[: len(least) - rest], least[rest:])[:starts]
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first, np.append(first[1:], starts) - 1


def divide(raw: bytes, offset: int, at: int, low: int, high: int, width: int) -> Iterator[tuple[int, ...]]:
    """Cells ``at, low, high, core, whole`` of the strings that start from ``low`` to ``high`` and elect ``at``.

    ``raw`` holds the text from byte ``offset`` on. Cells end where the distance to
    ``at`` is a multiple of ``width``, so that equal strings share a cell in any
    text. ``core`` hashes what all strings of such a cell have in common, ``whole``
    what those present cover; both together with their place relative to ``at``.
    Their seeds differ, so that both together identify a single string by 128 bits.
    """
    digest = xxhash.xxh3_64_intdigest
    while low <= high:
        nearest = (at - low) // width * width
        last = min(high, at - nearest)
        core = digest(raw[at - nearest - offset : at - nearest - width + 1 + REPEAT_BYTES - offset], nearest)
        yield at, low, last, core, digest(raw[low - offset : last + REPEAT_BYTES - offset], at - low + ELECTED)
        low = last + 1


def map_cells(df: DataFrame, cells: Callable[..., Iterator[tuple[int, ...]]]) -> DataFrame:
    """Rows of ``CELL`` made by ``cells`` from each row of ``df`` but its first column, the text's number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, found = [], []
            for number, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before = len(found)
                found.extend(cells(*rest))
                numbers.append(len(found) - before)
            rows = np.repeat(batch.column(0).to_numpy(), numbers)
            table = np.array(found, np.uint64).reshape(-1, 5).T
            places = [pa.array(c.astype(np.int32)) for c in table[:3]]
            hashes = [pa.array(c.view(np.int64)) for c in np.ascontiguousarray(table[3:])]
            names = ["row", "at", "low", "high", "core", "whole"]
            yield pa.RecordBatch.from_arrays([pa.array(rows), *places, *hashes], names=names)

    return df.mapInArrow(run, CELL)


def first_cells(text: str) -> Iterator[tuple[int, ...]]:
    """The widest cells of a text: one for each elected position."""
    raw = text.encode()
    for at, low, high in zip(*(e.tolist() for e in elect_starts(np.frombuffer(raw, np.uint8))), strict=True):
        yield from divide(raw, 0, at, low, high, ELECTED)


def rank_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells whose strings all repeat, and one example of each kind of cell that is undecided."""
    kinds = cells.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "at", "low", "high")).alias("one"))
    # Stored, so that the join can split the cells of a passage that very many texts share.
    copied = stored(kinds.where("n > 1").select("core", "whole"), "copied")
    repeated = cells.join(copied, ["core", "whole"]).select("row", "low", "high")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return repeated, kinds.join(mixed, "core").select("one.*")


def numbered_texts(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text`` with a number for each document; rows equal in both share it."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row"), "doc_id", text.alias("text"))


def packed_texts(docs: DataFrame) -> DataFrame:
    """``row, doc_id, packed``: texts compressed for the way to another executor."""
    texts = numbered_texts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([pack(t.as_py().encode()) for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed], names=["row", "doc_id", "packed"])

    return texts.mapInArrow(run, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, packed binary")


def contexts_of(undecided: DataFrame, docs: DataFrame) -> DataFrame:
    """``row, at, context, low, high``: the bytes that the strings of each undecided cell cover."""
    places = undecided.groupBy("row").agg(F.collect_list(F.struct("at", "low", "high")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for row, packed, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = unpack(packed)
                for c in cells:
                    context = raw[c["low"] : c["high"] + REPEAT_BYTES]
                    out.append({"row": row, "at": c["at"], "context": context, "low": c["low"], "high": c["high"]})
            schema = [("row", pa.int64()), ("at", pa.int32()), ("context", pa.binary()), ("low", pa.int32()), ("high", pa.int32())]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(schema))

    texts = packed_texts(docs).join(places, "row").select("row", "packed", "places")
    return texts.mapInArrow(run, "row long, at int, context binary, low int, high int").dropDuplicates(["row", "at"])


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``row, low, high``: every string of ``REPEAT_BYTES`` bytes that starts there also starts elsewhere."""
    cells = map_cells(numbered_texts(docs).select("row", "text"), first_cells)
    shared = cells.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    # Stored, so that the join can split the cells of a passage that very many texts share.
    shared = stored(shared, "shared")
    found, undecided = rank_cells(stored(cells.join(shared, "core"), "cells"))
    contexts = stored(contexts_of(undecided, docs), "contexts")
    undecided = contexts.select("row", "at", "low", "high")
    for width in CELL_WIDTHS:

        def narrower(context: bytes, offset: int, at: int, low: int, high: int, width: int = width):
            return divide(context, offset, at, low, high, width)

        bytes_of = contexts.select("row", "at", "context", F.col("low").alias("offset"))
        parts = undecided.join(bytes_of, ["row", "at"]).select("row", "context", "offset", "at", "low", "high")
        repeated, undecided = rank_cells(stored(map_cells(parts, narrower), "cells"))
        found = found.unionByName(repeated)
    return found


def merge_spans(places: list[dict]) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the strings that start within ``low`` to ``high``."""
    spans: list[tuple[int, int]] = []
    for low, high in sorted((p["low"], p["high"]) for p in places):
        end = high + REPEAT_BYTES
        if spans and low <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((low, end))
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans`` for every row of ``docs``.

    Each byte covered by a string of ``REPEAT_BYTES`` bytes that also starts anywhere
    else, in the same or another document, is removed; no copy stays. ``spans`` are
    the removed byte ranges, end exclusive, and the digest is that of the remaining
    bytes joined. Null texts count as empty; nothing is removed from a text shorter
    than the string length. Repeated rows are copies of each other.
    """
    places = repeated_starts(docs).groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("places"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed, cells in zip(batch.column(1), batch.column(2), strict=True):
                raw, kept, done = unpack(packed.as_py()), hashlib.sha256(), 0
                spans = merge_spans(cells.as_py() or [])
                for low, end in spans:
                    kept.update(raw[done:low])
                    done = end
                kept.update(raw[done:])
                removed = sum(b - a for a, b in spans)
                out.append((len(raw), removed, len(spans), kept.hexdigest(), spans))
            columns = [list(c) for c in zip(*out, strict=True)] or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32()))]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    texts = packed_texts(docs).join(places, "row", "left").select("doc_id", "packed", "places")
    return texts.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of the documents table without its repeated strings."""
    return remove_repeats(read_texts(spark, tables_dir, "documents"))
