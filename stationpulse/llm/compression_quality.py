"""Text quality from compression: does a text look like the good or the bad examples?

Two zstandard dictionaries are built from labelled texts, one per class. A text
that compresses better with the good dictionary resembles the good examples. The
difference of the two sizes, divided by the text's length, becomes a probability
through a logistic curve fitted on labelled texts that no dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.texts import map_texts, read_texts

#: Bounds of the fitting sample: rows of each class, and characters of a text that may enter it.
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 16_000
#: Share of the sample that builds the dictionaries; the rest fits the curve.
DICTIONARY_SHARE = 0.6
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: A text is kept from this score on.
THRESHOLD = 0.3


def build_dictionary(texts: Sequence[bytes]) -> bytes:
    """A zstandard dictionary of ``texts``; of too few to train on, their plain content."""
    parts = [t[i : i + 2000] for t in texts for i in range(0, len(t), 2000)]
    size = min(DICTIONARY_BYTES, sum(map(len, parts)) // 10)
    if len(parts) >= 50 and size >= 1024:
        return zstandard.train_dictionary(size, parts).as_bytes()
    return b"\n".join(parts)[:DICTIONARY_BYTES]


@dataclass
class QualityModel:
    """The two dictionaries and the curve's weights; small enough to travel with each task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def measure(self):
        """A function from a text to the curve's inputs."""

        def sizes(dictionary: bytes):
            data = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=data)
            return lambda raw: len(compressor.compress(raw))

        good, bad = sizes(self.good), sizes(self.bad)

        def inputs(text: str) -> tuple[float, ...]:
            raw = text.encode()
            length = len(raw) + 1
            of_good = good(raw)
            difference = 20 * (bad(raw) - of_good) / length
            # The same difference says more about a long text, and a text of repeats compresses well anyway.
            return 1.0, difference, difference * math.log(length), of_good / length, math.log(length)

        return inputs

    def scorer(self):
        """A function from a whole text to the probability that it is good."""
        inputs = self.measure()

        def score(text: str) -> float:
            logit = sum(w * x for w, x in zip(self.weights, inputs(text), strict=True))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))

        return score


def fit_curve(inputs: np.ndarray, good: np.ndarray, row_weights: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton steps, with a slight pull towards zero."""
    weights = np.zeros(inputs.shape[1])
    pull = 1e-2 * np.eye(len(weights))
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (row_weights * (good - p)) - pull @ weights
        curvature = inputs.T @ (inputs * (row_weights * p * (1 - p))[:, None]) + pull
        weights = weights + np.linalg.solve(curvature, slope)
    return tuple(map(float, weights))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled texts of each class, chosen by a hash of the id.

    Held-out documents, unlabelled ones, those with contradicting labels and texts
    beyond ``SAMPLE_CHARS`` characters never enter the fit. Where a class has no
    text at all, every score is near the share of good labels.
    """
    known = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where((F.col("quality") == F.col("most")) & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality")
    )
    totals = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
    # ``chosen`` has at most two times ``sample_rows`` rows of two numbers.
    rows = texts.join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("at"), "quality", "text")
    sample: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(rows.collect()):
        sample[row.quality].append(row.text.encode())

    cut = {q: math.ceil(len(t) * DICTIONARY_SHARE) for q, t in sample.items()}
    model = QualityModel(*(build_dictionary(sample[q][: cut[q]]) for q in (1, 0)))
    inputs_of = model.measure()
    inputs, good, weights = [(1.0, 0.0, 0.0, 0.0, 0.0)], [0.5], [1e-3]
    for quality, all_texts in sample.items():
        unseen = all_texts[cut[quality] :] or all_texts
        for raw in unseen:
            inputs.append(inputs_of(raw.decode()))
            good.append(quality)
            weights.append(totals[quality] / sum(totals.values()) * sum(map(len, sample.values())) / len(unseen))
    model.weights = fit_curve(np.array(inputs), np.array(good), np.array(weights))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The score depends on the whole text alone; null and empty texts get the score
    of an empty text. ``predicted`` is 1 from a score of ``THRESHOLD`` on.
    """

    def start():
        score = model.scorer()
        return lambda text: (score(text),)

    scored = map_texts(docs, ["doc_id"], "score double", start)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``THRESHOLD``, in all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        score = model.scorer()
        for batch in batches:
            good = [score(text or "") >= THRESHOLD for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    docs = read_texts(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_texts(spark, tables_dir, "labels")))
