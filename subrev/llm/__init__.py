"""Training-data operators: filtering, near duplicates, tokenization, packing and search.

Each module holds one operator that takes DataFrames and explicit parameters;
``queries`` applies them to the corpus tables of a folder. Nothing else in the
library imports this package.
"""
