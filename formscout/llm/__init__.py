"""Preparing text corpora for training language models: filters, scores, near-duplicate
removal, mixing and packing of documents, web pages and embedding vectors.

Each module holds one operator with its own general interface, followed by the function
of (spark, data_dir) that applies it to a whole stored table.
"""
