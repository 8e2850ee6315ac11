"""Near-duplicate texts by SimHash, searched with pivot distance tables.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints within
``max_bits`` differing bits agree in all but ``max_bits`` of any set of disjoint bit
blocks, so they meet in at least one bucket keyed by the agreeing blocks. Inside a
bucket the Hamming distances to many fixed reference fingerprints (pivots) are
tabulated; by the triangle inequality a pair whose distances to some pivot differ
by more than ``max_bits`` cannot be close and is discarded. The rest are compared
bit by bit. No link is lost, and buckets beyond a bound are split into blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.texts import map_texts, read_texts
from stationpulse.operators.components import connected_components
from stationpulse.sources.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Reference fingerprints whose distances are tabulated.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(16)], np.uint64)
#: Fingerprints of a bucket that are compared together; larger buckets are compared block by block.
BUCKET_ROWS = 1_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles as a signed 64-bit number; 0 for a text without words.

    A bit is 1 if it is set in more than half of the shingles' hashes. Repeated
    shingles count as often as they occur; a shorter text is one shingle.
    """
    words = text.encode().lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and the number ``simhash`` for every row of ``docs``."""
    return map_texts(docs, keep, "simhash long", lambda: lambda text: (fingerprint(text, shingle_words),))


def block_masks(distinct: int, max_bits: int) -> list[int]:
    """Bit masks such that two close fingerprints agree under at least one.

    The 64 bits are cut into ``max_bits`` + r blocks, of which close fingerprints
    share r. More fingerprints call for a larger r, so that a bucket stays small
    by chance; the result is the same for every r.
    """
    shared = 2
    while 64 * shared / (max_bits + shared) < np.log2(max(distinct, 2)) and shared < 6:
        shared += 1
    bounds = np.linspace(0, 64, max_bits + shared + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(bounds, bounds[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_buckets(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one it is linked to within its bucket.

    ``bucket`` numbers the buckets, equal numbers side by side.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))
    left = np.arange(len(prints))
    step = 1
    while len(left := left[left + step < len(prints)]):
        left = left[bucket[left] == bucket[left + step]]
        a = left[root[left] != root[left + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        b = a + step
        while len(a):
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        step += 1
    return root


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``simhash`` within ``max_bits`` bits."""
    prints = prints.select("simhash").distinct()
    masks = block_masks(prints.count(), max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(m).alias("key")) for i, m in enumerate(masks)])
    entries = prints.select("simhash", F.explode(keys).alias("k")).select("simhash", "k.*")
    sizes = entries.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    # A large bucket is dealt into parts; each pair of parts is compared as a group of its own.
    parts = F.ceil(F.col("size") / BUCKET_ROWS)
    part = F.pmod(F.xxhash64("simhash"), parts)
    groups = (
        entries.join(sizes, ["mask", "key"])
        .select("mask", "key", "simhash", part.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .groupBy("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("simhash").alias("prints"))
        .select("prints")
    )

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            bucket = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            root = link_buckets(values.view(np.uint64), bucket, max_bits)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], names=["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable through links. Texts
    without words, null ones included, share the fingerprint zero. Rows without an
    id take part; a group of only such rows has no component id.
    """
    prints = stored(fingerprints(docs, list(keep), shingle_words), "fingerprints")
    roots = connected_components(near_links(prints, max_bits)).withColumnsRenamed({"node": "simhash", "component": "root"})
    # Copies are counted as one fingerprint first. The joins' small sides are stored, so that
    # adaptive execution can split the other side where a group or a fingerprint has very many rows.
    least = prints.groupBy("simhash").agg(F.min("doc_id").alias("least_id")).join(roots, "simhash", "left")
    least = least.withColumn("root", F.coalesce("root", "simhash"))
    groups = stored(least.groupBy("root").agg(F.min("least_id").alias("component_id")), "groups")
    named = stored(least.join(groups, "root").select("simhash", "component_id"), "named")
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return prints.join(named, "simhash").select(*keep, digits.alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_texts(spark, tables_dir, "documents"))
