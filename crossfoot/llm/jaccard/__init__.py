"""Exact Jaccard similarity join on word shingles in metric space. The entry point is the ``join`` module."""
