"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, where the
operator is offered as a job over the ``documents`` table, a function of
``(spark, data_dir)`` that applies it to every row.
"""
