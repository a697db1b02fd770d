"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

No other part of the library imports this package. Its operators materialize intermediate tables under
``spark.checkpoint.dir``, so losing an executor only requires rerunning its in-flight tasks.
"""
