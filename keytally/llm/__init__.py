"""Operators that turn a text corpus into training data.

Every module holds one operator over DataFrames and, at its end, the function
that applies it to a folder of Parquet tables with production settings.
Spark partitions, shuffles and recovers the work; numpy and the tokenizer
libraries run inside tasks on bounded batches of rows.
"""
