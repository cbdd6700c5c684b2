"""feedline: Spark jobs for streams of change events and the archives they sit beside.

The package decodes and validates JSON change feeds, transforms keyed records,
counts distinct users exactly (or approximately) over hopping and tumbling
windows, keeps latest-row-per-key tables with optional expiry, and lands
downloaded archives (rating dumps, weather files, flight data) as typed tables.
Every operator is a plain ``DataFrame -> DataFrame`` function, so the same code
runs over a batch table and over a Structured Streaming source.

Layout:
  sources/    readers: topic dumps, captured event feeds, number streams, archives
  functions/  column expressions: JSON decode/encode, 32-bit arithmetic, time labels
  operators/  windows, distinct counts, latest-per-key, graph and ingest operators
  sinks/      topic, text-line and keyed-table writers
  streaming/  end-to-end streaming jobs with checkpoints
  plans/      named queries: (spark, data_dir) -> DataFrame
"""

# Work kept between calls is only found again by the version that wrote it.
__version__ = "0.2.0"

__all__ = ["session", "schemas"]
