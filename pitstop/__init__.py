"""pitstop: a point-in-time-correct offline feature store on Spark.

The package builds daily shopper, merchant and order feature snapshots from
raw order loads, stores them as date-partitioned Parquet, joins them to
labels as of each event's time to produce training sets, and runs the
quality, drift, catalog, retention and scoring jobs around them.

Every function takes and returns DataFrames (or writes them); Spark's
optimizer plans the work.  The sub-packages are:

``sources``    reading the raw tables and the feature store's storage layouts
``functions``  column expressions (date arithmetic, ratios, text folding)
``operators``  DataFrame-to-DataFrame building blocks (features, as-of joins,
               backfills, quality checks, scoring)
``plans``      complete jobs that read tables, compose operators and write
``streaming``  Structured Streaming versions of the ingestion jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
