"""Shared helpers: reading text tables and mapping Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.sources.tables import table_path

#: A word is a run of anything but space and the controls tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Rows whose results a Python worker holds at once.
SLICE_ROWS = 500


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, tables_dir, name))


def map_texts(
    docs: DataFrame, keep: Sequence[str], schema: str, start: Callable[[], Callable[[str], tuple]]
) -> DataFrame:
    """One output row per row of ``docs``: the ``keep`` columns, then a tuple of ``schema`` columns.

    ``start`` runs once per task and returns the function applied to each whole
    text; a null text counts as empty.
    """

    def start_slices():
        of_text = start()
        return lambda texts: [of_text(text) for text in texts]

    return map_text_slices(docs, keep, schema, start_slices)


def map_text_slices(
    docs: DataFrame, keep: Sequence[str], schema: str, start: Callable[[], Callable[[list[str]], list[tuple]]]
) -> DataFrame:
    """Like :func:`map_texts` with a function of some hundred texts at a time.

    Rows stream through in slices of Arrow batches.
    """
    kept = docs.select(*keep)
    added = docs.sparkSession.createDataFrame([], schema).schema
    out_schema = kept.schema
    for field in added:
        out_schema = out_schema.add(field)
    names = [f.name for f in out_schema]
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        of_texts = start()
        types = [to_arrow_type(f.dataType) for f in added]
        for whole in batches:
            for first in range(0, len(whole), SLICE_ROWS):
                batch = whole.slice(first, SLICE_ROWS)
                rows = of_texts(batch.column(width).to_pylist())
                columns = [[r[i] for r in rows] for i in range(len(types))]
                arrays = [batch.column(i) for i in range(width)]
                arrays += [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    texts = docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("_whole_text"))
    return texts.mapInArrow(run, out_schema)
