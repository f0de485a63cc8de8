"""Spark jobs that denormalize mouse and human gene tables into wide, searchable datasets."""

__version__ = "0.1.0"
