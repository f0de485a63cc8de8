"""Datasets and display columns that are declared in a JSON catalog instead of in code."""
