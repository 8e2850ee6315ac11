"""BPE encoding through a word lexicon compiled into a minimal acyclic transducer.

The corpus is split once to count its words. The most frequent ones are encoded and compiled
into a minimal acyclic automaton: words share their prefixes and suffixes, and the
numbers on the arcs of a word's path add up to its place in a table of identifier
sequences. The automaton is one flat file of 32-bit integers that every Python
worker of a machine maps into memory. Words outside the lexicon are merged by
the vocabulary's rules, so the lexicon's size changes the speed and never the result.
New words of some hundred texts are looked up and merged together, one array step for
all of them; very long ones are merged one by one with a heap.
"""

from __future__ import annotations

import functools
import hashlib
import mmap
import os
import struct
import tempfile
import uuid
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.byte_bpe import ID_BITS, Vocabulary, split_words, vocabulary_path
from stationpulse.llm.texts import map_text_slices, read_texts
from stationpulse.llm.token_counts import merge_symbols
from stationpulse.sources.tables import stored

#: Words compiled into the lexicon; bounds the automaton's size and build time.
LEXICON_WORDS = 100_000
#: Encoded words of each of the two generations that a Python worker remembers.
REMEMBERED_WORDS = 400_000
#: Bytes of a word beyond which it is merged with a heap, in time that grows little faster than its length.
LONG_WORD = 64
#: Characters of text whose words are counted together before they are passed on.
COUNTED_CHARS = 8_000_000


class Merger:
    """The vocabulary's merge rules for many words at once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.none = len(vocabulary.merged)
        pairs = np.fromiter(vocabulary.ranks, np.int64, len(vocabulary.ranks))
        order = np.argsort(pairs)
        # The last pair is no rule, so that every search ends inside the table.
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(vocabulary.ranks.values(), np.int32, len(pairs))[order], self.none).astype(np.int32)
        self.merged = np.array(vocabulary.merged, np.int32)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the rules for pairs of ids; ``none`` where there is no rule or an id is -1."""
        pair = left.astype(np.int64) << ID_BITS | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], self.none)

    def merge(self, letters: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Packed ids of words given as rows of bytes: lowest rank first, leftmost of equals.

        In each round every unfinished word merges one pair and becomes one id shorter.
        """
        packed: list[bytes] = [b""] * len(letters)
        row = np.arange(len(letters))
        ids = np.where(np.arange(letters.shape[1]) < lengths[:, None], self.byte_ids[letters], -1)
        ids = np.hstack([ids, np.full((len(ids), 1), -1, np.int32)])
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(row):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(row)), best]
            done = rank == self.none
            if done.any():
                finished = ids[done]
                used = finished >= 0
                flat, ends = finished[used].astype("<u4").tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
                for i, start, end in zip(row[done].tolist(), [0, *ends], ends, strict=False):
                    packed[i] = flat[start:end]
                row, ids, ranks, best, rank = (a[~done] for a in (row, ids, ranks, best, rank))
            if not len(row):
                break
            every, width = np.arange(len(row)), np.arange(ids.shape[1])
            ids[every, best] = self.merged[rank]
            ids = ids[width != best[:, None] + 1].reshape(len(row), -1)
            ranks = ranks[width[:-1] != best[:, None]].reshape(len(row), -1)
            if ids.shape[1] < 2:
                ranks = np.full((len(row), 1), self.none, np.int32)
                continue
            # The pairs on both sides of the new id are new; a word's last id has -1 beside it.
            right = np.minimum(best, ranks.shape[1] - 1)
            ranks[every, right] = self.rank(ids[every, right], ids[every, right + 1])
            left = np.maximum(best - 1, 0)
            ranks[every, left] = self.rank(ids[every, left], ids[every, left + 1])
        return packed


def as_letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, filled up with zeros, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.array(words, f"S{lengths.max()}").view(np.uint8).reshape(len(words), -1), lengths


def by_length(words: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Words in groups of about equal length; those beyond ``LONG_WORD`` bytes one by one."""
    ordered = sorted(words, key=len)
    start = bisect_right(ordered, 0, key=len)
    for limit in (6, 9, 12, 16, 24, 40, LONG_WORD):
        end = bisect_right(ordered, limit, start, key=len)
        if end > start:
            yield ordered[start:end]
        start = end
    yield from ([word] for word in ordered[start:])


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]], path: str) -> None:
    """Write the minimal acyclic transducer of distinct (word, ids) entries to ``path``.

    Sections, each led by its length: the first state, whether a state ends a word,
    256 times the state plus the label of each arc, arc targets, arc numbers, start of
    each word's ids, the ids.
    """
    words = sorted(entries)
    arcs: list[tuple[tuple[int, int], ...]] = []
    ends: list[int] = []
    accepted: list[int] = []
    known: dict[tuple, int] = {}

    def freeze(state: list) -> int:
        """The number of an equal state made before, or a new one."""
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(arcs)
            ends.append(key[0])
            arcs.append(key[1])
            accepted.append(key[0] + sum(accepted[target] for _, target in key[1]))
        return known[key]

    # ``path_states`` are the open states of the last word's path: [ends a word, arcs so far].
    path_states: list[list] = [[0, []]]
    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([word, last]))
        for depth in range(len(last), shared, -1):
            path_states[depth - 1][1].append((last[depth - 1], freeze(path_states.pop())))
        path_states += [[0, []] for _ in word[shared:]]
        path_states[-1][0] = 1
        last = word
    for depth in range(len(last), 0, -1):
        path_states[depth - 1][1].append((last[depth - 1], freeze(path_states.pop())))
    root = freeze(path_states.pop())

    keys, targets, numbers = array("i"), array("i"), array("i")
    for state, out in enumerate(arcs):
        before = ends[state]
        for label, target in out:
            keys.append(state << 8 | label)
            targets.append(target)
            numbers.append(before)
            before += accepted[target]
    starts, ids = array("i", [0]), array("i")
    for _, word_ids in words:
        ids.extend(word_ids)
        starts.append(len(ids))
    with open(path, "wb") as f:
        for section in (array("i", [root]), array("i", ends), keys, targets, numbers, starts, ids):
            array("i", [len(section)]).tofile(f)
            section.tofile(f)


class Lexicon:
    """A compiled lexicon mapped into memory."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            whole = np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), np.int32)
        sections, at = [], 0
        while at < len(whole):
            sections.append(whole[at + 1 : at + 1 + whole[at]])
            at += 1 + whole[at]
        root, self.ends, self.keys, self.targets, self.numbers, self.starts, self.ids = sections
        self.root = root[0]

    def find(self, letters: np.ndarray, lengths: np.ndarray) -> list[bytes | None]:
        """Packed ids of words given as rows of bytes, None for those that the lexicon lacks."""
        found: list[bytes | None] = [None] * len(letters)
        if not len(self.keys):
            return found
        row = np.arange(len(letters))
        state, place = np.full(len(row), self.root), np.zeros(len(row), np.int64)
        for depth in range(letters.shape[1] + 1):
            ends = (lengths[row] == depth) & (self.ends[state] == 1)
            for i, at in zip(row[ends].tolist(), place[ends].tolist(), strict=True):
                found[i] = self.ids[self.starts[at] : self.starts[at + 1]].tobytes()
            if depth == letters.shape[1]:
                break
            key = state << 8 | letters[row, depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = (self.keys[arc] == key) & (lengths[row] > depth)
            row, arc = row[on], arc[on]
            state, place = self.targets[arc], place[on] + self.numbers[arc]
        return found


class Encoder:
    """Packed identifiers (unsigned 32-bit, little-endian) of texts.

    Words met lately are remembered in two generations; the older one is dropped when
    the younger one is full, so frequent words stay.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None) -> None:
        self.vocabulary, self.lexicon, self.merger = vocabulary, lexicon, Merger(vocabulary)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of words, from the lexicon or merged by the rules."""
        raw = {word.encode(): word for word in words}
        encoded: dict[str, bytes] = {}
        for group in by_length(raw):
            if len(group[0]) > LONG_WORD:
                ids = [i for i in merge_symbols(group[0], self.vocabulary) if i >= 0]
                encoded[raw[group[0]]] = struct.pack(f"<{len(ids)}I", *ids)
                continue
            letters, lengths = as_letters(group)
            found = self.lexicon.find(letters, lengths) if self.lexicon else [None] * len(group)
            if new := [i for i, ids in enumerate(found) if ids is None]:
                for i, ids in zip(new, self.merger.merge(letters[new], lengths[new]), strict=True):
                    found[i] = ids
            encoded.update(zip(map(raw.__getitem__, group), found, strict=True))
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [
            [split_words(piece) if special is None else special for piece, special in self.vocabulary.pieces(text)]
            for text in texts
        ]
        words = set().union(*(piece for pieces in cut for piece in pieces if isinstance(piece, list)))
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        new = words - self.known.keys()
        again = new & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        self.known |= self.encode_words(new - again)
        of_word = self.known.__getitem__
        return [
            b"".join([b"".join(map(of_word, p)) if isinstance(p, list) else p.to_bytes(4, "little") for p in pieces])
            for pieces in cut
        ]


def decode(packed: bytes, vocabulary: Vocabulary) -> str:
    """The text of packed identifiers; bytes that are no UTF-8 become U+FFFD."""
    ids = memoryview(packed).cast("I")
    return b"".join(map(vocabulary.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _encoder(lexicon_file: str, vocabulary) -> Encoder:
    """One encoder per Python worker, which later tasks find warm."""
    return Encoder(vocabulary.value, Lexicon(SparkFiles.get(lexicon_file)))


def frequent_words(docs: DataFrame, vocabulary, words: int) -> list[str]:
    """The most frequent words over all texts, at most ``words`` of them.

    Words of about equal frequency are taken or left together, and no executor
    sends more than its share of the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value.pieces
        seen: Counter[str] = Counter()
        chars = 0

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": [*seen.keys()], "n": [*seen.values()]})
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                for piece, special in pieces(text.as_py()):
                    if special is None:
                        seen.update(split_words(piece))
                        chars += len(piece)
                if chars > COUNTED_CHARS:
                    yield counted()
                    chars = 0
        yield counted()

    parts = docs.select("text").where("text is not null").mapInArrow(count, "word string, n long")
    # Eight steps for each doubling of the count: few enough to look at all of them here.
    step = F.floor(8 * F.log2("n")).alias("step")
    totals = parts.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") > 1) & (F.length("word") < 64))
    counts = stored(totals.select("word", step), "word-counts")
    lowest, chosen = None, 0
    for row in sorted(counts.groupBy("step").count().collect(), reverse=True):
        chosen += row["count"]
        if chosen > words:
            break
        lowest = row["step"]
    return [] if lowest is None else [r.word for r in counts.where(F.col("step") >= lowest).select("word").collect()]


def start_encoding(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS):
    """Compile the lexicon of ``docs`` and return a function for tasks that gives their encoder."""
    spark = docs.sparkSession.sparkContext
    vocabulary = spark.broadcast(Vocabulary(vocabulary_file))
    words = frequent_words(docs, vocabulary, lexicon_words)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    encoded = Encoder(vocabulary.value).encode_words(words)
    compile_lexicon(((w.encode(), np.frombuffer(ids, np.int32).tolist()) for w, ids in encoded.items()), path)
    spark.addFile(path)  # Spark hands the file to every executor, also to those that join later
    return lambda: _encoder(name, vocabulary)


def encode_texts(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``; a null or empty text has no ids.

    Identifiers equal those of the vocabulary's own library, special strings
    inside a text included.
    """
    encoder = start_encoding(docs, vocabulary_file, lexicon_words)

    def start():
        encode = encoder().encode
        return lambda texts: [(np.frombuffer(packed, np.int32),) for packed in encode(texts)]

    return map_text_slices(docs, ["doc_id"], "token_ids array<int>", start)


def encoding_digests(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256, round_trip``.

    The digests are those of the packed identifiers and of the decoded text in
    UTF-8. ``round_trip`` tells whether the decoded text is the original one.
    """
    encoder = start_encoding(docs, vocabulary_file, lexicon_words)

    def start():
        own = encoder()

        def digests(text: str, packed: bytes) -> tuple:
            decoded = decode(packed, own.vocabulary)
            digest = hashlib.sha256(decoded.encode()).hexdigest()
            return len(packed) // 4, hashlib.sha256(packed).hexdigest(), digest, decoded == text

        return lambda texts: list(map(digests, texts, own.encode(texts)))

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
    return map_text_slices(docs, ["doc_id"], schema, start)


def document_encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the documents table through the BPE vocabulary, as digests."""
    return encoding_digests(read_texts(spark, tables_dir, "documents"), vocabulary_path())
