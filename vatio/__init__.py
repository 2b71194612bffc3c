"""vatio: curation, storage and reporting of an electricity retailer's raw exports on Spark.

The package is organised by the layer a Spark user works in:

* ``vatio.functions`` - Column expressions (accent stripping, title case, Spanish number
  words, the date rule, the email and phone rules, the run-date stamp).
* ``vatio.operators`` - DataFrame -> DataFrame transforms built from those expressions:
  cleaning steps, the report joins, aggregates, data-quality checks, merges.
* ``vatio.sources`` - reading raw exports (Parquet or CSV), catalog tables partitioned by
  run date, CSV result export and the warehouse sink.
* ``vatio.plans`` - the jobs: curation of each export, the report, the warehouse load and
  the nightly run that chains them.
* ``vatio.streaming`` - the same curation applied to files that arrive in a landing folder.

Importing the package starts no Spark session; every function receives its session or
DataFrame from the caller.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
