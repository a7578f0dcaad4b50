"""Training-data preparation: deduplication, filtering, search and encoding of text corpora.

Every operator takes and returns DataFrames. Nothing else in the library
imports this package. Operators read only the columns they name, so tables
may carry any further columns.
"""
