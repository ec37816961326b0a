"""quire: layered (Bronze, Silver, Gold) curation of book-review data on Spark.

The package is a set of DataFrame-to-DataFrame operators and the batch and
streaming jobs built from them.  Every operator uses built-in Spark
expressions, so Catalyst can push filters into the scans, prune columns and
plan joins and aggregations for the data at hand.
"""

__version__ = "0.1.0"
