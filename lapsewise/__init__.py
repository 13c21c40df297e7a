"""lapsewise: customer-retention analytics on Spark.

The package cleans raw invoice lines, derives recency / frequency / monetary
and behavioural features with a churn label per distributor, scores and
segments distributors, produces data-quality and exploratory reports, and
trains, tunes, compares and explains churn classifiers.  Every step is a
DataFrame-in, DataFrame-out function (or a ``pyspark.ml``-style estimator)
that runs on the executors; only small parameter tables reach the driver.

Layout:

* ``sources``   -- reading raw sheets and stored tables, writing tables.
* ``functions`` -- column-level helpers: exact rounding, text trimming,
  distributed ranks and prefix sums.
* ``operators`` -- the DataFrame operators (cleaning, features, segments,
  reports, model preparation, scoring metrics, search logs).
* ``models``    -- churn classifiers and their explanations.
* ``plans``     -- end-to-end jobs that read a data directory and return a
  DataFrame, writing tables where the job calls for it.
* ``streaming`` -- Structured Streaming ingest of late-delivered lines.
"""

__version__ = "0.1.0"
