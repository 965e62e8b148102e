"""Spark analytics for comparing subscription video platforms.

Every analysis is a function from DataFrames to a lazy DataFrame, built only
from Spark's own operators so that Catalyst can prune, push down and plan it.
Platform labels, the plan catalogue, the paid-plan list and date parameters
are arguments rather than constants.

Layout:

* ``sources``   -- declared table schemas, readers and the curated-table loaders.
* ``functions`` -- column expressions shared by the analyses (exact percentages,
  month names, activity status, completed months).
* ``plans``     -- the plan catalogue: validation, level and price lookups,
  plan-change classification.
* ``operators`` -- the analyses, grouped by subject.
* ``streaming`` -- Structured Streaming jobs over the subscriber and viewing feeds.
* ``jobs``      -- one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
