"""Country-by-year indicator analytics on Spark.

The library turns a sparse long panel of observations (one value per country,
indicator and year) into the studies a statistics team runs over it: per-country
correlation of a target indicator with its predictors, a pooled linear model
with the project's two-stage gap filling, catalog lookups, request-log reports
and the ingest of posted observations. Every operator is a function from
DataFrames to DataFrames; nothing is pulled to the driver.

Sub-packages:

* ``sources``   -- typed readers and atomic writers for tables and exports.
* ``functions`` -- column expressions: code forms, validation rules, statistics.
* ``operators`` -- DataFrame transformations (cleaning, matrices, correlation,
  regression, catalog and request-log reports).
* ``plans``     -- end-to-end jobs that read the tables, run operators and write.
* ``streaming`` -- Structured Streaming jobs over the posted-observation and
  lookup request logs.
"""

__version__ = "0.1.0"
