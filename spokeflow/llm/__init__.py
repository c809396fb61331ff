"""Training data for language models: extraction, filtering, deduplication and tokenization on Spark.

Each operator is a DataFrame transformation; :mod:`spokeflow.llm.jobs` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
