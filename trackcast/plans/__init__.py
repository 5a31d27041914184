"""Batch jobs over song data, built from the operators.

Every job is a function of ``(spark, source)`` that returns a DataFrame. Jobs that write tables or
models also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that can be expressed in SQL have a ``.sql`` file of the same name in the same directory.
"""
