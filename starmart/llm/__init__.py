"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames; :mod:`starmart.llm.jobs` applies them to a tables folder.
"""
