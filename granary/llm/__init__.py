"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator with its own general interface and the job
``(spark, folder) -> DataFrame`` that applies it to the corpus tables in ``folder``.
"""
