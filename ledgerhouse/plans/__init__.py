"""Jobs.  Each public job takes ``(spark, data_dir)``: the folder holding the
landed tables (``payment_rows``, ``feed_files``, ``denylist_docs``,
``blocked_names``) as Parquet datasets, and returns a DataFrame."""
