"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

The operators take DataFrames and read only the columns they need, so extra columns have no effect.
Nothing else in the library imports this package.
"""
