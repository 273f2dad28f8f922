"""precoflow: retail fuel-price analytics on Apache Spark.

The package turns landed fuel-price collection files (semicolon-separated text,
ZIP archives, catalog pages and download-folder listings) into cleaned price
tables and price reports. Every job is a plain function from DataFrames (or a
session plus paths) to a DataFrame, so Catalyst plans the whole pipeline.

Subpackages:

* ``functions``  column expressions: price parsing, dates, quote-aware splitting,
  file-name rules and two-decimal formatting.
* ``sources``    readers for the landed inputs: price tables, raw lines, partial
  aggregates, ZIP archives and catalog pages.
* ``operators``  reusable relational building blocks: exact and approximate
  distribution statistics, rankings, partial-mean merging, listing diffs.
* ``plans``      the end-to-end jobs (reports, map-reduce means, ingestion,
  catalog and download bookkeeping), each with a ``run_*`` entry point.
* ``streaming``  Structured Streaming versions of the ingestion and report jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
