"""marketlens: merchant, traffic, rating, text, log and stream analytics on Spark.

Every job is a plain function from DataFrames to DataFrames built on the
DataFrame API, Spark SQL, Structured Streaming or Spark ML, so Catalyst plans
it and the work scales with the cluster.  ``plans`` holds the batch reports,
``streaming`` the live jobs, ``operators`` reusable relational building blocks,
``functions`` column expressions and ``sources`` readers and writers.
"""

__version__ = "0.1.0"
