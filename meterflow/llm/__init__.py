"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own DataFrame interface and a thin job
of (spark, root) that applies it to a whole table of ``root``.  ``words``,
``tokens`` and ``components`` are the helpers that they share.
"""
