"""opinio: product-review analytics on Spark.

Batch jobs load raw reviews and product catalogs, number reviews, join them to
products and publish monthly rating summaries; streaming jobs land and ingest
review events; scoring jobs label review text with a user-supplied model on
the executors. Everything is expressed with the DataFrame and SQL APIs so that
Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
