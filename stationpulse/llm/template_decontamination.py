"""Benchmark items in a corpus, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units of measurement become
typed placeholders. Windows of template words are joined by hash with those of the
benchmark. A question with new parameters has the same template; whether it is the
same question is decided by its slots: one benchmark value must stand for one value
of the document throughout. Different benchmark values may well become equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.texts import read_texts

WINDOW_WORDS = 8
#: Of a document, every fourth window is looked up; of the benchmark, every window is known.
#: Together they find every common passage of 11 template words (8 + 4 - 1) or more.
STEP = 4
#: A leak agrees in at least this share of the item's words.
LEAST_SHARE = 0.25
#: Benchmark windows that may be sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
#: Units of measurement that are placeholders after a number.
UNITS = (
    "mm cm m km in ft yd mi miles meters metres g kg mg lb lbs oz pounds grams l ml liters litres gallons "
    "s sec seconds min minutes h hours days weeks months years mph kph percent dollars euros cents degrees"
).split()
#: Marks in front of a number, a unit and a name; a word that has one of these controls in front is taken for a slot.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"


def mark_slots(text: Column) -> Column:
    """The text in lower case, with a mark in front of each number, unit and name.

    Every capitalised word counts as a name, as a sentence may open with one.
    """
    units = "|".join(UNITS)
    marked = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}])(?=\p{Lu}\p{Ll})", NAME)
    with_numbers = F.regexp_replace(marked, rf"(?<=\d) ?(?=(?i:{units})\b)", f" {UNIT}")
    with_numbers = F.regexp_replace(with_numbers, r"\d+", f" {NUMBER}$0 ")
    return F.lower(F.when(marked.rlike(r"\d"), with_numbers).otherwise(marked))


def spellings(benchmark: DataFrame) -> DataFrame:
    """``item_id, text`` of every item as it may stand in a document.

    That is at the start or in the middle of a sentence, or without capitals.
    """
    first, rest = F.substring("text", 1, 1), F.expr("substring(text, 2)")
    texts = F.array(F.concat(F.upper(first), rest), F.concat(F.lower(first), rest), F.lower("text"))
    return benchmark.select("item_id", F.explode(F.array_distinct(texts)).alias("text")).distinct()


def _split(text: Column) -> Column:
    """Words of letters, digits and marks; anything else separates them."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}\x01-\x03]+"), "")


def templates(texts: DataFrame, key: str) -> DataFrame:
    """``key, hashes, slots`` of every text: its words' hashes with slots emptied, and the slots' values."""
    marked = texts.select(key, mark_slots(F.coalesce("text", F.lit(""))).alias("marked"))
    has_slot = F.col("marked").rlike(r"[\x01-\x03]")
    emptied = F.when(has_slot, F.regexp_replace("marked", r"([\x01-\x03])[\p{L}\p{M}\p{N}]+", "$1"))
    value = F.transform(_split(F.col("marked")), lambda w: F.when(w.rlike(r"^[\x01-\x03]"), w))
    return marked.select(
        key,
        F.transform(_split(F.coalesce(emptied, "marked")), lambda w: F.xxhash64(w)).alias("hashes"),
        F.when(has_slot, value).alias("slots"),
    )


def template_windows(hashes: DataFrame, key: str, window_words: int = WINDOW_WORDS, step: int = 1) -> DataFrame:
    """``key, at, template, slots`` of every ``step``-th window of every text of ``templates``.

    ``template`` is the hash of the window with its slots emptied, ``slots`` their
    values in order (empty where there is none).
    """

    def window(start: Column) -> Column:
        return F.struct(
            F.xxhash64(F.slice("hashes", start, window_words)).alias("template"),
            F.when(F.col("slots").isNotNull(), F.array_join(F.slice("slots", start, window_words), " ")).alias("slots"),
        )

    starts = F.sequence(F.lit(1), F.size("hashes") - (window_words - 1), F.lit(step))
    windows = F.when(F.size("hashes") >= window_words, F.transform(starts, window))
    # The outer form keeps Spark from computing the windows once more to filter out texts without any.
    return hashes.select(key, F.posexplode_outer(windows).alias("n", "w")).select(
        key, (F.col("n") * step).alias("at"), "w.template", F.coalesce("w.slots", F.lit("")).alias("slots")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``key, item_id, n_windows, n_slots, reworded`` of every benchmark item found in a document.

    An item is found where a passage of ``window_words`` + 3 template words and a ``LEAST_SHARE`` of the item agrees and all windows of the same alignment fill their slots consistently.
    In one of these windows at least half the words must be literal or all slots hold the same values, as rows of numbers are alike everywhere.
    A shorter item is found where it stands as a whole; below ``window_words`` its slots must hold the same values, too.
    ``reworded`` tells that some slot holds another value than the benchmark's.
    Null and empty items are not found; repeated benchmark rows count once.
    """
    items, texts = templates(spellings(benchmark), "item_id"), templates(docs, key)
    n_words = F.size("hashes")
    short = items.where(n_words.between(1, window_words + STEP - 2)).select(n_words.alias("n")).distinct()

    def look_up(items: DataFrame, words: int, step: int) -> DataFrame:
        lengths = items.groupBy("item_id").agg(F.max(n_words).alias("item_words"))
        known = template_windows(items, "item_id", words).distinct().join(lengths, "item_id")
        known = known.select("item_id", "item_words", "template", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
        if known.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
            known = F.broadcast(known)
        return template_windows(texts, key, words, step).join(known, "template").withColumn("words", F.lit(words))

    hits = look_up(items, window_words, STEP)
    for n in sorted(r.n for r in short.collect()):
        whole = look_up(items.where(n_words == n), n, 1)
        hits = hits.union(whole if n >= window_words else whole.where("slots = item_slots"))
    aligned = [F.col(key), F.col("item_id"), (F.col("at") - F.col("item_at")).alias("shift")]
    pairs = F.arrays_zip(F.split("item_slots", " ").alias("theirs"), F.split("slots", " ").alias("ours"))
    filled = F.when(F.col("slots") != "", pairs)
    values = F.array_distinct(F.flatten(F.collect_set(filled)))
    telling = (F.col("slots") == F.col("item_slots")) | (2 * F.size(F.split("slots", " ")) <= F.col("words"))
    # Looked-up windows leave up to STEP - 1 agreeing words unseen on either side.
    agreeing = F.max("words") + STEP * (F.count_distinct("at") - 1) + 2 * (STEP - 1)
    found = (
        hits.groupBy(*aligned)
        .agg(
            F.count("*").alias("n_windows"),
            values.alias("values"),
            F.max(telling).alias("telling"),
            (agreeing >= LEAST_SHARE * F.max("item_words")).alias("enough"),
        )
        .where("telling and enough")
    )

    n_slots = F.size("values")
    consistent = found.where(F.size(F.array_distinct(F.transform("values", lambda v: v.theirs))) == n_slots)
    return consistent.groupBy(key, "item_id").agg(
        F.max("n_windows").alias("n_windows"),
        F.max(n_slots).alias("n_slots"),
        F.min(F.exists("values", lambda v: v.theirs != v.ours)).alias("reworded"),
    )


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "benchmark"))
