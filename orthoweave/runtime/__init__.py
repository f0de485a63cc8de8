"""Spark runtime utilities: session management, scratch storage and concurrent job submission."""
