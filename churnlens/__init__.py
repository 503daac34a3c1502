"""churnlens: churn and retention analytics for a subscriber base, on Spark.

The library reads a subscriber snapshot, its change feed and a churn-reason
dictionary, and answers why subscribers leave, what that costs and who may
leave next.  Every report is a function that takes DataFrames and returns a
lazy DataFrame built from built-in Spark expressions, so the same code runs on
a laptop or on a cluster.

Layout:

* ``schema``     declared schemas of the three input tables
* ``sources``    readers and writers (Parquet, CSV, tables)
* ``functions``  column-level helpers: exact percentages, bands, rule cards
* ``operators``  reusable DataFrame operators (shares, rates, audits, change
                 sequencing, merges, estimates)
* ``plans``      the reports and jobs composed from the operators
* ``streaming``  Structured Streaming jobs over the change feed
"""

__all__ = ["schema", "sources", "functions", "operators", "plans", "streaming"]
