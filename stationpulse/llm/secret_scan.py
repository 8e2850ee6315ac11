"""Find secrets in texts by regular expressions behind a trigram inverted index.

From each rule's pattern a Boolean query over trigrams is derived: every match
must contain the trigrams of one of a few literal strings. Each block of texts is
indexed once (trigram -> texts that contain it), the rules' queries are answered by
intersecting and uniting postings, and the expression runs only on the texts that
remain. A rule whose pattern demands no trigram scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.texts import read_texts

#: Characters of text indexed together; a longer text makes a block of its own.
BLOCK_CHARS = 4_000_000
#: Literal strings followed at once through a pattern before they are turned into trigrams.
MAX_LITERALS = 64
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of the match or of one group."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    min_length: int = 1

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True,
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}", min_length=24),
)
#: What may stand between the lines of a key, also in quoted text and in strings with escaped line ends.
_KEY_GAP = r"""(?:[\s"'>]|\\[nr])"""
#: A key from its first line to its END line. Where that is missing, the key ends with its base64 lines;
#: the last of them may be short if it stands alone in its line or ends the text.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_KEY_GAP}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    rf"(?:{_KEY_GAP}++(?:[A-Za-z0-9+/]{{1,15}}+={{0,2}}+\Z|(?:[A-Za-z0-9+/=]{{4}}){{1,4}}+(?=[\r\n\\\"']|\Z)))?)?"
)
#: Key formats with a fixed mark of their own.
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES

#: A query holds if, for one of its alternatives, every trigram occurs; None always holds.
Query = frozenset[frozenset[bytes]] | None


def trigram_query(pattern: str) -> list[Query]:
    """Queries that every text with a match of ``pattern`` fulfils, in lower case.

    The pattern's parts are followed in order. As long as they allow only a few
    literal strings, these are extended; where a part is open-ended, the strings so
    far become one query and the next literal starts afresh.
    """
    queries: list[Query] = []

    def close(literals: set[str]) -> None:
        found = {frozenset(s.encode()[i : i + 3] for i in range(len(s.encode()) - 2)) for s in literals}
        if all(found):  # an alternative that asks for more than another adds nothing
            queries.append(frozenset(f for f in found if not any(other < f for other in found)))

    def literals_of(part) -> set[str] | None:
        """All strings that one parsed part can match, or None if there are too many."""
        kind, value = part
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
            return {chr(c).lower() for _, c in value}
        if kind is op.SUBPATTERN:
            return join(value[3])
        if kind is op.BRANCH:
            branches = [join(branch) for branch in value[1]]
            return None if None in branches else set().union(*branches)
        if kind is op.MAX_REPEAT and value[1] <= 5:
            inner = join(value[2])
            if inner is None:
                return None
            repeats = [{"".join(p) for p in product(inner, repeat=n)} for n in range(value[0], value[1] + 1)]
            return set().union(*repeats)
        return None

    def join(parts) -> set[str] | None:
        whole = {""}
        for part in parts:
            found = literals_of(part)
            if found is None or len(whole) * len(found) > MAX_LITERALS:
                return None
            whole = {a + b for a in whole for b in found}
        return whole

    literals = {""}
    for part in _parser.parse(pattern):
        found = literals_of(part)
        if found is not None and len(literals) * len(found) <= MAX_LITERALS:
            literals = {a + b for a in literals for b in found}
        else:
            close(literals)
            literals = found if found is not None and len(found) <= MAX_LITERALS else {""}
    close(literals)
    return queries


class TrigramIndex:
    """Postings of the trigrams that some rule asks for, over one block of texts."""

    def __init__(self, texts: Sequence[str], wanted: Sequence[bytes]) -> None:
        raw = [t.encode() for t in texts]
        self.size = len(raw)
        ends = np.cumsum([len(r) + 1 for r in raw])
        block = np.frombuffer(b"\n".join(raw).lower(), np.uint8).astype(np.uint32)
        codes = block[:-2] << 16 | block[1:-1] << 8 | block[2:] if len(block) > 2 else block[:0]
        asked = np.zeros(1 << 24, bool)
        asked[[int.from_bytes(w, "big") for w in wanted]] = True
        at = np.flatnonzero(asked[codes])
        codes, rows = codes[at], np.searchsorted(ends, at, side="right")
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], rows[order]
        bounds = {w: np.searchsorted(codes, [c := int.from_bytes(w, "big"), c + 1]) for w in wanted}
        self.postings = {w: np.unique(rows[a:b]) for w, (a, b) in bounds.items()}

    def candidates(self, queries: list[Query]) -> np.ndarray:
        """Ascending numbers of the texts that fulfil every query."""
        rows = np.arange(self.size)
        for query in queries:
            either = np.empty(0, int)
            for trigrams in query:
                every = rows
                for t in trigrams:
                    every = np.intersect1d(every, self.postings[t], assume_unique=True)
                either = np.union1d(either, every)
            rows = either
        return rows


class Scanner:
    """Compiled rules with their queries."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = [(r, r.compiled(), trigram_query(r.pattern)) for r in rules]
        self.wanted = sorted({t for _, _, qs in self.rules for q in qs for alternative in q for t in alternative})

    def scan(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """For each text its (start, rule number, end) spans in order, in code points."""
        index = TrigramIndex(texts, self.wanted)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, pattern, queries) in enumerate(self.rules):
            for row in index.candidates(queries):
                for m in pattern.finditer(texts[row]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                        found[row].append((m.start(), number, m.end()))
        for spans in found:
            spans.sort()
        return found


def blocks(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive blocks of at most ``BLOCK_CHARS`` characters, or of one longer text."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > BLOCK_CHARS:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``.

    ``secrets`` lists the spans as ``(kind, start, end)``: code points, end
    exclusive, by start and then in the order of ``rules``. Matches of one kind do
    not overlap; those of different kinds may. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kinds = [r.kind for r in rules]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in blocks(texts):
                spans = [
                    [{"kind": kinds[k], "start": start, "end": end} for start, k, end in found]
                    for found in scanner.scan(texts[a:b])
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(spans, SPANS)], names=["doc_id", "secrets"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")))
    return texts.mapInArrow(run, f"doc_id {id_type}, secrets array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``[kind]`` and ``n_chars`` kept in step.

    Overlapping secrets are replaced together, named after the first. All other
    texts, null ones included, and all other columns stay as they are.
    """
    at = docs.columns.index("text")
    length = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def without(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{rules[kind].kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            lengths = batch.column(length).to_pylist() if length is not None else []
            for a, b in blocks(full := [t or "" for t in texts]):
                for i, spans in enumerate(scanner.scan(full[a:b]), a):
                    if spans:
                        texts[i] = without(texts[i], spans)
                        if length is not None:
                            lengths[i] = len(texts[i])
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.types[at])
            if length is not None:
                columns[length] = pa.array(lengths, batch.schema.types[length])
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def secret_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, all spans as text."""
    spans = find_secrets(docs, rules)
    base = [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    def joined(column: Column) -> Column:
        parts = F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
        return F.array_join(parts, ",")

    return spans.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("secrets", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in the documents table."""
    return secret_report(read_texts(spark, tables_dir, "documents"))
