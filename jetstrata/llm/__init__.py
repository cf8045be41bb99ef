"""LLM training data preparation: archives, filtering, deduplication, search and tokenization.

The operators take DataFrames of documents with an integer `doc_id` and a string `text`. `jobs`
applies each operator to the tables in a data directory. The rest of the library does not depend on
this package.
"""
