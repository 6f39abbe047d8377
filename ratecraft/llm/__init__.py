"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Text work runs inside
Spark tasks on Arrow batches, so a task holds one batch at a time.
"""
