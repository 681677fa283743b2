"""Preparation of training text at corpus scale: extraction, deduplication, filtering, mixing, tokenization and search.

Each module holds one operator and the query that applies it to a table.  Work
that SQL functions cannot express runs on Arrow batches inside Spark's tasks;
Spark partitions, shuffles and stores everything between them.
"""
