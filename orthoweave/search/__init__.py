"""Datasets for gene search: documents, facets and an inverted index."""
