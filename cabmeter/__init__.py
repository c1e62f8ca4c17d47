"""cabmeter: taxi-trip analytics on Apache Spark.

The package turns raw monthly trip files into cleaned staging tables, a star
schema and revenue, growth, percentile and ranking reports; it loads files
idempotently, checks data quality, aggregates trip and event streams with
Structured Streaming, and trains and applies a tip-prediction model with MLlib.

Layout:

* ``functions``  – column expressions (fingerprints, calendar parts, decoders)
* ``operators``  – DataFrame-level building blocks (dedupe, joins, checks,
  insert-only merges, partitioned layouts)
* ``sources``    – readers and writers (CSV, Parquet, external tables, JDBC,
  paged APIs, topics)
* ``plans``      – the models and reports themselves, DataFrame in, DataFrame out
* ``streaming``  – streaming jobs and their sinks
* ``ml``         – the tip model
* ``jobs``       – runnable jobs of the form ``job(spark, data_dir, **params)``
"""

__version__ = "0.1.0"
