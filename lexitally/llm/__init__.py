"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; the
functions of ``(spark, data_dir)`` beside them apply one to the tables of a
folder.  Nothing outside this package imports it.
"""
