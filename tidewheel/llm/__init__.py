"""Operators that prepare training corpora for language models. See ``README.md`` in this directory for a guide.

Nothing else in the library depends on this package.
"""
