"""platecheck: restaurant-inspection warehouse jobs on Apache Spark.

The package turns raw, snapshot-style inspection pulls (one row per cited
violation, every value text) into a cleaned, validated star schema and
answers analytical questions over the published warehouse.  Every step is a
DataFrame transformation, so Catalyst plans it and the work spreads over a
cluster:

* ``platecheck.functions`` - Column helpers (white space, lenient parsing,
  exact rounding).
* ``platecheck.sources``   - table and snapshot scans, the paged API source.
* ``platecheck.operators`` - cleaning rules, dedup, quarantine routing,
  dimensional model, quality gates, sketches.
* ``platecheck.plans``     - runnable jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``platecheck.sinks``     - atomic versioned publishing and relational loads.
* ``platecheck.streaming`` - Structured Streaming monitor of landing pulls.
"""

__version__ = "0.1.0"
