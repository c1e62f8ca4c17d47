"""Runnable jobs: ``job(spark, data_dir, **params) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs
that store tables write them below the session's shared working folder (see
``cabmeter.session.workspace``).
"""
