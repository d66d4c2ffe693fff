"""Operators that turn a web crawl into training data for language models.

They take DataFrames with fixed column names, such as ``doc_id`` and ``text``, and ignore any other
columns. Null text is treated as empty. Intermediate tables are written to ``spark.checkpoint.dir``, and
every step is a pure function of its input, so losing an executor only requires recomputing its partitions.
"""
