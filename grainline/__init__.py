"""grainline: batch reports, cleaning jobs, text counts, wide-column cells and
streaming jobs expressed as plain functions over Spark DataFrames.

Layout:

- ``functions``  column expressions (tokenizers, date and count parsing, rates,
  hours of day, JSON encode/decode, metric packing)
- ``operators``  DataFrame-to-DataFrame transforms, usable on tables and, where
  stateless, on streams
- ``sources``    readers and writers (text, TSV, CSV, JSON, JDBC, catalog,
  files, stream sources and sinks)
- ``streaming``  Structured Streaming jobs (windowed counts, keyed state,
  database sinks, stream joins)
- ``plans``      whole jobs that read the raw tables, run the operators and
  write their outputs
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
