"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole landed table.
"""
