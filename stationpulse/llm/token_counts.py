"""Exact token counts of a byte-level BPE vocabulary without producing identifiers.

Each word starts as one symbol per byte in a doubly linked list. A heap holds
the adjacent pairs that have a merge rule; the pair of lowest rank is popped and
merged until no rule applies. A word's count is its number of bytes less its
number of merges. The work is O(n log n) in a word's length, so a text that is
one unbroken run of letters is no trouble.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.byte_bpe import ID_BITS, SPLIT, Vocabulary, vocabulary_path
from stationpulse.llm.texts import map_texts, read_texts

#: Counts of distinct words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


def merge_symbols(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The BPE symbols of ``word``, each followed by a -1 for every merge that made it."""
    rank_of, merged_id = vocabulary.ranks.get, vocabulary.merged
    ids = [vocabulary.byte_ids[b] for b in word]
    n = len(ids)
    # A heap entry is rank << 32 | position of the left symbol: the leftmost of equal ranks comes first.
    heap = []
    for i in range(n - 1):
        if (rank := rank_of(ids[i] << ID_BITS | ids[i + 1])) is not None:
            heap.append(rank << 32 | i)
    if not heap:
        return ids
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        entry = heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        j = after[i]
        # Stale if either symbol was merged since the entry was pushed.
        if ids[i] < 0 or j >= n or rank_of(ids[i] << ID_BITS | ids[j]) != rank:
            continue
        new = ids[i] = merged_id[rank]
        ids[j] = -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := rank_of(new << ID_BITS | ids[k])) is not None:
                heappush(heap, rank << 32 | i)
        h = before[i]
        if h >= 0 and (rank := rank_of(ids[h] << ID_BITS | new)) is not None:
            heappush(heap, rank << 32 | h)
    return ids


def count_symbols(word: bytes, vocabulary: Vocabulary) -> int:
    """Number of BPE symbols that ``word`` ends up as: its bytes less its merges."""
    return len(word) - merge_symbols(word, vocabulary).count(-1)


class WordCounts(dict):
    """Symbols per word, worked out when a word is first met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = count_symbols(word.encode(), self.vocabulary)
        if len(word) < 64:
            self[word] = n
        return n

    def of_text(self, text: str) -> int:
        total = 0
        for piece, special in self.vocabulary.pieces(text):
            total += 1 if special is not None else sum(map(self.__getitem__, SPLIT.findall(piece)))
        return total

    def __reduce__(self):
        return WordCounts, (self.vocabulary,)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null or empty text has no bytes and no tokens. Special strings inside a
    text count as one token each. Rows with null or repeated ids are counted
    like any other.
    """
    counts = docs.sparkSession.sparkContext.broadcast(WordCounts(Vocabulary(vocabulary_file)))

    def start():
        of_text = counts.value.of_text
        return lambda text: (len(text.encode()), of_text(text))

    counted = map_texts(docs, ["doc_id"], "n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the documents table, flagging those beyond a 1,024-token context."""
    return count_tokens(read_texts(spark, tables_dir, "documents"), vocabulary_path())
