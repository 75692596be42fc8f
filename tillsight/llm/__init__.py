"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``jobs`` applies each to the tables in a data directory.
Nothing else in the library depends on this package.
"""
