"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables (``subscribers.parquet``,
``content_consumption.parquet``, ``contents.parquet``,
``plan_catalogue.parquet``).  Report jobs return their lazy result; landing,
state and streaming jobs first write their tables under the shared work
folder (see ``storage``) and return what they wrote, read back.
"""
