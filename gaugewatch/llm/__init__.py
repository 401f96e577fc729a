"""Prepare text corpora for language model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package.
"""
