"""Jobs over stored tables, and runnable plans over a folder of source tables.

Each module holds store-level jobs (taking a :class:`TableStore`) and plan
functions of ``(spark, data_dir)`` that read the Parquet source tables in
``data_dir`` (``reviews``, ``products``, ``review_events``,
``dashboard_categories``), run the job in a fresh store and return the
result as a DataFrame.
"""
