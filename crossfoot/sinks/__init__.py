"""Atomic writers that make any job safe to interrupt and rerun."""
