"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables.
"""
