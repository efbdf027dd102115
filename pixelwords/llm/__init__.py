"""Operators for preparing text collections as training data for language models.

Every operator takes and returns Spark DataFrames; ``queries`` applies them to a
folder of tables.
"""
