"""Collocations: word pairs and longer phrases that stand together more often than their parts suggest.

Every position of a text gives a window: the language, the word there and up to four
words after it. A task counts its windows in a HAT-trie: a shallow trie over words
whose leaves are hash containers, which burst into a level of their own when they grow.
A full trie is spilled as one sorted run. Runs are cut at the borders of prefix ranges,
each range goes to one task, and the task merges its runs block by block. How often a
phrase occurs is the number of windows that begin with it, and these lie side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationpulse.llm.texts import read_texts
from stationpulse.sources.tables import stored

#: Words of the longest phrase.
PHRASE_WORDS = 5
MIN_COUNT = 100
FIRST_PHRASES = 2_000
#: Entries at which a container bursts, and at which a task spills its trie.
BURST_ENTRIES = 5_000
SPILL_ENTRIES = 600_000
#: Windows of a run that are packed together, and that a merging task sorts together.
BLOCK_WINDOWS = 5_000
MERGE_WINDOWS = 1_000_000
#: Texts from which the borders of the ranges are taken, and the step between their windows.
SAMPLED_TEXTS = 2_000
SAMPLED_STEP = 20

PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]")
#: Separates the words of a window; sorts before all bytes of a word.
GAP = b"\0"
#: Follows a window that occurs more than once, before the number in decimal digits.
TIMES = b"\0\0"
#: Sorts after every window that begins with the same words, and before all others.
BEYOND = b"\1"
#: Bytes with a meaning of their own in runs, and how they are written if words hold them.
ESCAPES = {b"\1": b"\2\5", b"\0": b"\2\4", b"\n": b"\2\6"}


def escape(raw: bytes) -> bytes:
    if b"\2" in raw:
        raw = raw.replace(b"\2", b"\2\7")
    for byte, written in ESCAPES.items():
        if byte in raw:
            raw = raw.replace(byte, written)
    return raw


def unescape(raw: bytes) -> bytes:
    for byte, written in ESCAPES.items():
        raw = raw.replace(written, byte)
    return raw.replace(b"\2\7", b"\2")


def pieces(text: str) -> Iterator[list[bytes]]:
    """The words of each piece, A-Z in lower case."""
    for piece in PIECE_ENDS.split(text.encode().lower()):
        if words := escape(piece).split():
            yield words


class Branch(dict):
    """A trie node: the container or branch that follows each word."""


class PhraseTrie:
    """Counts of windows; the words of a branch's path are left out of its containers."""

    def __init__(self) -> None:
        self.languages = Branch()
        self.entries = 0

    def add(self, language: bytes, words: list[bytes]) -> None:
        """Count the windows that start at each of ``words``."""
        root = self.languages.get(language)
        if root is None:
            root = self.languages[language] = Branch()
        for i, word in enumerate(words):
            node, parent, rest = root.get(word), root, i + 1
            while node.__class__ is Branch:
                word = words[rest] if rest < min(i + PHRASE_WORDS, len(words)) else b""
                node, parent, rest = node.get(word), node, rest + 1
            if node is None:
                node = parent[word] = {}
            window = GAP.join(words[rest : i + PHRASE_WORDS])
            if window in node:
                node[window] += 1
            else:
                node[window] = 1
                self.entries += 1
                if len(node) > BURST_ENTRIES and rest < i + PHRASE_WORDS:
                    parent[word] = burst(node)

    def run(self) -> list[bytes]:
        """All windows in order, and the trie empty again."""
        found: list[bytes] = []
        for language in sorted(self.languages):
            unload(self.languages[language], language + GAP, found)
        self.__init__()
        return found


def burst(container: dict[bytes, int]) -> Branch:
    """The container's windows dealt to containers by their first word."""
    branch = Branch()
    for window, n in container.items():
        word, _, rest = window.partition(GAP)
        branch.setdefault(word, {})[rest] = n
    return branch


def unload(branch: Branch, path: bytes, found: list[bytes]) -> None:
    """Append the windows below ``path`` in order."""
    for word in sorted(branch):
        node = branch[word]
        # The empty word stands for windows that end here.
        here = path + word if word else path[:-1]
        if node.__class__ is Branch:
            unload(node, here + GAP, found)
            continue
        for rest in sorted(node):
            window = here + GAP + rest if rest else here
            n = node[rest]
            found.append(window if n == 1 else window + TIMES + b"%d" % n)


def sorted_runs(borders: list[bytes]):
    """A task body that turns texts into blocks of sorted runs: ``range, first, windows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, pack = PhraseTrie(), zstandard.ZstdCompressor(level=1).compress

        def spilled() -> Iterator[pa.RecordBatch]:
            windows = trie.run()
            ends = [*(bisect_left(windows, border) for border in borders), len(windows)]
            start = 0
            for number, end in enumerate(ends):
                blocks = [windows[i : min(i + BLOCK_WINDOWS, end)] for i in range(start, end, BLOCK_WINDOWS)]
                start = end
                columns = [[number] * len(blocks), [b[0] for b in blocks], [pack(b"\n".join(b)) for b in blocks]]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)]
                if blocks:
                    yield pa.RecordBatch.from_arrays(arrays, names=["range", "first", "windows"])

        for batch in batches:
            for language, text in zip(batch.column(0), batch.column(1), strict=True):
                name = escape(language.as_py().encode())
                for words in pieces(text.as_py()):
                    trie.add(name, words)
                    if trie.entries > SPILL_ENTRIES:
                        yield from spilled()
        yield from spilled()

    return run


def frequent_prefixes(windows: list[bytes], min_count: int) -> Iterator[tuple[bytes, int]]:
    """Phrases that at least ``min_count`` of the sorted windows begin with, and all at either edge.

    Those at an edge may go on in the neighbouring windows, whatever their number here.
    """
    repeated = [i for i, window in enumerate(windows) if TIMES in window]
    extra = [0, *accumulate(int(windows[i].rpartition(TIMES)[2]) - 1 for i in repeated)]
    first, last = (windows[i].partition(TIMES)[0] + GAP for i in (0, -1))

    def below(path: bytes, start: int, end: int, words: int) -> Iterator[tuple[bytes, int]]:
        """The phrases one word longer than ``path``, whose windows are those from ``start`` to ``end``."""
        at, depth = start, len(path)
        while at < end:
            window = windows[at]
            gap = window.find(GAP, depth)
            phrase = window if gap < 0 else window[:gap]
            until = at + 1
            if until < end and windows[until].startswith(phrase):
                until = bisect_left(windows, phrase + BEYOND, until, end)
            n = until - at
            if repeated:
                n += extra[bisect_left(repeated, until)] - extra[bisect_left(repeated, at)]
            inner = phrase + GAP
            if n >= min_count or first.startswith(inner) or last.startswith(inner):
                yield phrase, n
                if words < PHRASE_WORDS:
                    # Windows that end with this phrase come first.
                    longer = bisect_left(windows, inner + BEYOND, at, until)
                    yield from below(inner, longer, until, words + 1)
            at = until

    yield from below(b"", 0, len(windows), 0)


def merge_runs(min_count: int):
    """A task body that merges the blocks of its ranges, in order of their first windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        held: list[bytes] = []
        limit = MERGE_WINDOWS

        def counted(windows: list[bytes]) -> pa.RecordBatch:
            found = list(frequent_prefixes(windows, min_count)) if windows else []
            split = [[unescape(w).decode() for w in phrase.split(GAP)] for phrase, _ in found]
            columns = [[s[0] for s in split], [s[1:] for s in split], [n for _, n in found]]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.list_(pa.string()), pa.int64()), strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["lang", "words", "n"])

        for batch in batches:
            for first, block in zip(batch.column(0), batch.column(1), strict=True):
                if len(held) > limit:
                    held.sort()
                    # No later block holds a window before this one's first.
                    ready = bisect_left(held, first.as_py())
                    yield counted(held[:ready])
                    held = held[ready:]
                    limit = max(MERGE_WINDOWS, 2 * len(held))
                held += unpack(block.as_py()).split(b"\n")
        held.sort()
        yield counted(held)

    return run


def range_borders(texts: DataFrame, ranges: int) -> list[bytes]:
    """Windows that cut all windows into ``ranges`` parts of about equal size.

    They are taken from about ``SAMPLED_TEXTS`` texts. Only the balance between tasks
    depends on them, never a count.
    """
    share = min(1.0, SAMPLED_TEXTS / max(texts.count(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for language, text in zip(batch.column(0), batch.column(1), strict=True):
                trie = PhraseTrie()
                for words in pieces(text.as_py()):
                    trie.add(escape(language.as_py().encode()), words)
                found += trie.run()[len(text.as_py()) % SAMPLED_STEP :: SAMPLED_STEP]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["window"])

    sample = texts.sample(share, seed=1).mapInArrow(run, "window binary")
    windows = sorted(bytes(row.window) for row in sample.collect())
    return sorted({windows[len(windows) * i // ranges] for i in range(1, ranges)}) if windows else []


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, n`` of each phrase of up to five words that occurs ``min_count`` times or more.

    The phrase without words counts all words of a language. A null language is
    ``und``, a null text empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    borders = range_borders(texts, ranges)
    runs = texts.mapInArrow(sorted_runs(borders), "range int, first binary, windows binary")
    dealt = runs.repartitionById(len(borders) + 1, "range").sortWithinPartitions("first").select("first", "windows")
    parts = dealt.mapInArrow(merge_runs(min_count), "lang string, words array<string>, n long")
    counts = parts.groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.size("words") == 0))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, first: int = FIRST_PHRASES) -> DataFrame:
    """The ``first`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase. Cut in two, its parts occur ``l`` and ``r`` times, and with
    ``n`` words in all the score is 1000 a n / (l r), rounded down, at the cut where it is
    lowest. A phrase is left out if a longer one with as many occurrences contains it.
    Texts are read with A-Z in lower case; no phrase crosses a punctuation mark or line end.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts")
    phrases = counts.where("size(words) > 1").withColumnRenamed("n", "a")
    inside = phrases.select("lang", "a", F.expr(
        "explode(flatten(transform(sequence(2, greatest(size(words) - 1, 2)), k -> "
        "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))) as words"
    ), F.size("words").alias("longer")).where("size(words) < longer")
    covered = inside.groupBy("lang", "words").agg(F.max("a").alias("longest"))
    chosen = phrases.join(covered, ["lang", "words"], "left").where("longest is null or longest < a").drop("longest")

    cuts = chosen.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words))")})
    totals = counts.where("size(words) = 0").select("lang", "n")
    scored = (
        cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", 1000 * whole["a"] * whole["n"], whole["l"] * whole["r"])
    best = scored.withColumn("score", score).groupBy("lang", "words", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    phrase = F.concat_ws(" ", "words")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the documents table."""
    return collocations(read_texts(spark, tables_dir, "documents"))
