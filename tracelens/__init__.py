"""Compute-cluster trace analytics on Spark.

The package reads the six logs of a cluster trace (machine events and attributes,
job and task events, task placement constraints and task resource usage) into typed
DataFrames and answers operational questions about them as lazy Spark plans.

Layout:

* ``tracelens.schemas`` - table schemas, event codes, trace constants.
* ``tracelens.sources`` - readers for Parquet tables, raw CSV shards and raw lines.
* ``tracelens.functions`` - column expressions shared by the analyses.
* ``tracelens.operators`` - reusable relational building blocks (top-k, exact
  quantiles, interval splitting, bounded broadcast, connected components, ...).
* ``tracelens.plans`` - the analyses, each a function from DataFrames to a DataFrame.
* ``tracelens.streaming`` - Structured Streaming versions of the incremental jobs.
* ``tracelens.jobs`` - one runnable job per analysis: ``job(spark, root)``.

Importing the package starts nothing; the caller owns the SparkSession.
"""

__all__ = ["schemas"]
