"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a job
``(spark, input_folder) -> DataFrame`` that applies it to the whole input table.
"""
