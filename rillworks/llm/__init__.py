"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and selects only the columns it needs, so other columns cannot collide with its internal
ones. Functions named ``drop_*`` and ``remove_*`` return the input columns. :mod:`rillworks.llm.plans` applies the
operators to a directory of tables. Nothing else in the library depends on this package.
"""
