"""tessera: DataFrame-in, DataFrame-out analytics for four study workloads on Spark.

Sub-packages:

* ``sources``   - typed readers for the raw tables, sinks and run-scoped storage.
* ``functions`` - Column-valued building blocks (distances, colour spaces, text patterns,
  distribution tails).
* ``operators`` - generic operators that take DataFrames and column names
  (quality checks, ordered positions, summaries, tests, spatial clustering, images, text, models).
* ``plans``     - the study jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
