"""Exact duplicates, conversation repair and collocations against brute force, on small made-up rows."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stationpulse.llm import hash_index, phrase_trie, turn_repair

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# -- exact duplicates -------------------------------------------------------


@pytest.mark.parametrize("bucket_rows", [3, 20_000])
def test_copies_equal_a_plain_grouping(spark, bucket_rows):
    rng = random.Random(1)
    texts = ["Storm", "storm", "STORM ", "É", "é", "", None, "x" * 5_000, "a\x00b", "a"]
    rows = [(i, rng.choice(texts), 0) for i in range(150)]
    rows += [(1_000 + i, "one text in a third of all rows", 0) for i in range(75)]
    rows += [(None, "storm", 0), (None, "only without id", 0), (None, "only without id", 0), (1_074, rows[-1][1], 0)]
    # A column that the index also names must not disturb it.
    docs = spark.createDataFrame(rows, "doc_id long, text string, page long")
    found = hash_index.exact_duplicates(docs, bucket_rows).collect()

    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(CAPITALS)].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), digest) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({h: 1 for *_, h in expected})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_no_documents_give_no_copies(spark):
    assert hash_index.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# -- conversations ----------------------------------------------------------


def cheapest_repair(rows):
    """Cost, audit and turns by trying edits in order of (cost, audit); ``rows`` are (role, text, must_go, truncated)."""
    sound = re.compile("(s?(ua)+)?")
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and sound.fullmatch(roles):
            return cost, audit, list(turns)
        if (at, audit) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, audit))
        if cost <= 2 * len(rows):
            for r, name in (("u", "user"), ("a", "assistant")):
                heapq.heappush(queue, (cost + 5, audit + "I", at, roles + r, (*turns, (name, ""))))
        if at < len(rows):
            role, text, must_go, truncated = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, turns))
            if not must_go:
                extra = 5 if truncated else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[:1], (*turns, (role, text))))
                for r, name in (("u", "user"), ("a", "assistant")):
                    if r != role[:1]:
                        heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + r, (*turns, (name, text))))
    raise AssertionError("no repair")


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    rng = random.Random(5)
    # Made-up turns, damaged on purpose.
    texts = ["It rains.", "Why?", "No end", " \t", "", None, "Go on!  ", "Level 7"]
    roles = ["system", "user", "user", "user", "assistant", "assistant", "assistant", None, "tool"]
    rows = []
    for conv in range(300):
        turns = [rng.choice([None, *range(12)]) if rng.random() < 0.1 else i for i in range(rng.randint(1, 8))]
        rows += [(conv, turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Turn {i}.") for i, turn in enumerate(turns)]
    rows += [row for row in rows if rng.random() < 0.1]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    report = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    repaired = defaultdict(list)
    for r in sorted(turn_repair.repaired_turns(turns).collect()):
        repaired[r.conv_id].append((r.role, r.text))

    for conv in range(300):
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        faults, read = Counter(), []
        for i, (_, role, text) in enumerate(own):
            blank, again = not text.strip(" \t"), (role, text) in [(r, x) for _, r, x in own[:i]]
            truncated = not blank and not again and text.rstrip(" ")[-1] not in ".!?"
            faults["blank" if blank else "duplicate" if again else "truncated" if truncated else "sound"] += 1
            read.append((role, text, blank or again, truncated))
        cost, audit, expected = cheapest_repair(read)
        got = report[conv]
        assert (got.cost, got.audit, repaired[conv]) == (cost, audit, expected)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, expected)).encode()).hexdigest()
        assert (got.blank, got.duplicate, got.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        initials = [r[:1] for _, r, _ in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = {t for t, _, _ in own if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversations_are_mended_as_they_are_read():
    turns: list = []
    conversation = turn_repair.Conversation(lambda role, text: turns.append(role))
    for i in range(100_000):
        conversation.read(i, ("user", "assistant")[i % 2], f"Line {i}.", False)
        assert len(conversation.waiting) < 10
    assert conversation.finish() == (0, "K" * 100_000) and len(turns) == 100_000


def test_conversations_without_turns_are_reported(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Rain?")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.report_all(turns, ids).collect()}
    assert len(found) == 3 and (found[1].cost, found[1].audit) == (2, "D")
    assert (found[2].cost, found[2].audit, found[2].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    assert turn_repair.repair_report(turns.where("false")).count() == 0


# -- collocations -----------------------------------------------------------


def plain_counts(rows):
    """Number of each phrase of up to five words; the phrase without words counts all words."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words, lang = tuple(w for w in re.split("[ \t]+", piece) if w), "und" if lang is None else lang
            counts[lang, ()] += len(words)
            counts.update((lang, words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def plain_collocations(rows, min_count, first):
    counts = plain_counts(rows)
    phrases = {p: a for p, a in counts.items() if a >= min_count and len(p[1]) > 1}
    covered = {
        (lang, words[i : i + k])
        for (lang, words), a in phrases.items()
        for k in range(2, len(words))
        for i in range(len(words) - k + 1)
        if a >= counts[lang, words[i : i + k]]
    }
    scored = defaultdict(list)
    for (lang, words), a in phrases.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * counts[lang, ()] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, i, p.decode(), -a, l, r, counts[lang, ()], -s)
        for lang, found in scored.items()
        for i, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)
    }


def phrase_rows():
    rng = random.Random(9)
    words = ["Wind", "wind", "rain", "é", "É", "a\x00b", "a", "a\x01", "\x02", "\x1c", "mast", "x.y", "gauge,", "north\n", "north\t", "ab"]
    rows = [(rng.choice(["en", "de", None, "und", ""]), " ".join(rng.choices(words, range(16, 0, -1), k=rng.randint(0, 60)))) for _ in range(300)]
    return rows + [("en", None), ("en", " \t\n"), (None, "one")] + [("en", "the same old line of text")] * 90


def test_phrases_are_counted_through_bursts_spills_and_merges(monkeypatch):
    for name, size in {"BURST_ENTRIES": 5, "SPILL_ENTRIES": 300, "BLOCK_WINDOWS": 7, "MERGE_WINDOWS": 50}.items():
        monkeypatch.setattr(phrase_trie, name, size)
    rows = [("und" if lang is None else lang, text or "") for lang, text in phrase_rows()]
    borders = [b"de\0wind", b"en\0a\0rain", b"en\0the\0same", b"und"]
    texts = pa.RecordBatch.from_pydict({"lang": [r[0] for r in rows], "text": [r[1] for r in rows]})
    blocks = [b for batch in phrase_trie.sorted_runs(borders)([texts]) for b in batch.to_pylist()]
    assert len({b["range"] for b in blocks}) == 5
    found = Counter()
    for number in range(5):
        own = sorted((b["first"], b["windows"]) for b in blocks if b["range"] == number)
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*own, strict=True)], names=["first", "windows"])
        for part in phrase_trie.merge_runs(4)([batch]):
            for row in part.to_pylist():
                found[row["lang"], tuple(row["words"])] += row["n"]
    expected = plain_counts(rows)
    assert {p: n for p, n in found.items() if n >= 4} == {p: n for p, n in expected.items() if n >= 4}


@pytest.mark.parametrize("min_count, first", [(5, 2000), (20, 7)])
def test_collocations_equal_plain_counts(spark, min_count, first):
    rows = phrase_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(3)
    found = {tuple(r) for r in phrase_trie.collocations(docs, min_count, first).collect()}
    assert found == plain_collocations(rows, min_count, first) and found


def test_no_texts_have_no_collocations(spark):
    assert phrase_trie.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
