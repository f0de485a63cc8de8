"""Lookup jobs for user-submitted gene lists."""
