"""Text quality rules as a ledger of failure bits.

Every rule is evaluated once per text. The ledger stores one bit per failed rule
next to the measurements behind them. Policies are sets of rules with a version;
applying one, or asking what a policy would keep without one of its rules, only
masks and counts the stored bits and never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.texts import WORD_GAP, read_texts

WINDOW_WORDS = 8


def _measured(name: str) -> Column:
    return F.col(f"measured.{name}")


def _share(part: str, whole: str, percent: int) -> Column:
    """Whether ``part`` makes up more than ``percent`` of ``whole``, in whole numbers."""
    return 100 * _measured(part) > percent * _measured(whole)


def rules() -> dict[str, Column]:
    """Failure condition by rule. A rule's place is its bit: only append, so that old ledgers stay valid."""
    return {
        "few_words": _measured("n_words") < 20,
        "repeated_words": _share("n_repeat_words", "n_words", 30),
        "symbols": _share("n_symbols", "n_words", 30),
        "repeated_lines": _share("n_dup_lines", "n_lines", 30),
        "short_words": _measured("word_chars") < 2 * _measured("n_words"),
        "long_words": _measured("word_chars") > 20 * _measured("n_words"),
        "capitals": _share("n_capitals", "word_chars", 40),
    }


@dataclass(frozen=True)
class Policy:
    """A version of what makes a text fail."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(rules())
        return sum(1 << names.index(r) for r in self.rules)


BASE_POLICY = Policy(1, ("few_words", "repeated_words"))
FULL_POLICY = Policy(
    2, ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words", "capitals")
)


def repeated_window_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes in order."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(by_hash, F.slice(by_hash, 2, F.size(windows)), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    at = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    # Each window adds the words up to the start of the next repeated one, eight at most.
    added = F.zip_with(at, F.slice(at, 2, F.size(windows)), lambda a, b: F.least(F.coalesce(b - a, F.lit(8)), F.lit(8)))
    repeated = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), repeated).otherwise(0)


def build_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id, measured, failed`` for every row of ``docs``.

    ``measured`` holds the counts that the rules use, ``failed`` one bit per failed
    rule. Null and empty texts measure zero everywhere and fail for too few words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.select("doc_id", text.alias("text"), lines.alias("lines"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    hashed = hashed.select("doc_id", "text", "lines", F.size("words").alias("n_words"), F.col("words").alias("windows"))
    covered = 1
    while covered < WINDOW_WORDS:  # the hash of 2 neighbouring hashes covers twice as many words
        rest = F.slice("windows", covered + 1, F.greatest(F.size("windows") - covered, F.lit(0)))
        pairs = F.zip_with("windows", rest, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        hashed = hashed.withColumn("windows", pairs)
        covered *= 2
    whole = F.slice("windows", 1, F.greatest(F.col("n_words") - (WINDOW_WORDS - 1), F.lit(0)))
    counted = hashed.withColumn("windows", whole)
    measured = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.regexp_replace("text", WORD_GAP, "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")),
        "n_capitals": F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("windows")),
    }
    ledger = counted.select("doc_id", F.struct(*[c.cast("long").alias(n) for n, c in measured.items()]).alias("measured"))
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(rules().values()):
        failed = failed + F.when(condition, F.lit(1 << bit).cast("long")).otherwise(0)
    return ledger.withColumn("failed", failed)


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails one of the policy's rules."""
    return F.col("failed").bitwiseAND(policy.mask) != 0


def ablations(ledger: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """What each rule of the policy costs: ``version, rule, n_failed, n_failed_alone``.

    ``n_failed_alone`` texts fail no other rule of the policy: they would be kept
    without this one. Equal failure patterns are counted first, so the rest of the
    work depends on the number of patterns and not of texts.
    """
    pattern = F.col("failed").bitwiseAND(policy.mask).alias("pattern")
    patterns = ledger.groupBy(pattern).agg(F.count("*").alias("n"))
    bits = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy(0, (r,)).mask).alias("bit")) for r in policy.rules]))
    of_rule = patterns.select("pattern", "n", bits.alias("r")).select("pattern", "n", "r.*")
    return of_rule.groupBy(F.lit(policy.version).alias("version"), "rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdicts of the quality rules over the documents table."""
    ledger = build_ledger(read_texts(spark, tables_dir, "documents"))
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select(
        "doc_id",
        *[_measured(m).alias(m) for m in measured],
        fails(BASE_POLICY).alias("base_failed"),
        (~fails(BASE_POLICY) & ~fails(FULL_POLICY)).alias("kept"),
        "failed",
    )
