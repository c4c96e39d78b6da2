"""The analysis jobs over a folder of purchase tables.

Each public job takes ``(spark, folder)`` and returns a DataFrame; the folder
holds ``customer_purchases.parquet`` and, for the feed and change jobs,
``purchase_updates``, ``feed_files`` and ``purchase_feed_lines``.
"""
