"""Data quality checks to run on the sources and datasets before a release."""
