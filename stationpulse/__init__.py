"""Station telemetry on Spark.

Weather stations publish JSON readings to a keyed topic. This package turns
that topic, the reading archive, the weather web-API polls and the write log
of the latest-value store into DataFrames: validation and decoding,
first-arrival deduplication, retries and reject envelopes, rain alerts,
per-station latest status, archive maintenance, search-index documents and
dashboard analytics (battery mix, message loss, sequence gaps). Batch and
Structured Streaming entry points share the same column expressions.
"""

__version__ = "0.1.0"
