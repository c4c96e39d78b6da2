"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface and, where a
job over a documents table is useful as it stands, a function of
``(spark, folder)``. Texts are handled as UTF-8 bytes in NumPy inside Arrow
batches, so a task works on a few megabytes at a time whatever the table size.
"""
