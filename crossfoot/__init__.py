"""Crossfoot: reconcile export sales between source feeds and reporting tables, on Spark."""

__version__ = "0.1.0"
