"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames. Text never passes through the
driver whole; what the driver or a broadcast holds has a stated bound.
"""
