"""Operators that prepare large text corpora for training language models.

Nothing outside this subpackage imports it, so it can be left out of an
installation that only needs the price jobs.
"""
