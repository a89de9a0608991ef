"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

Nothing else in Stillwell depends on this subpackage.
"""
