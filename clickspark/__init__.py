"""clickspark: ad-click analytics on Spark DataFrames, Spark SQL and MLlib.

The package turns an ad-click star schema (impressions, searches, ads, users,
categories, locations, page views and phone requests) into joined extracts,
per-user features, exact stratified samples, click models with their holdout
metrics, batch and streaming scoring, and click reports.

Layout:

* ``sources``   -- typed table loading, CSV sinks and scans, versioned tables
* ``functions`` -- column expressions (date parsing, clipping, hashing, filters)
* ``operators`` -- DataFrame-to-DataFrame building blocks (joins, reports,
  sampling, metrics, features, models)
* ``plans``     -- end-to-end jobs taking ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
