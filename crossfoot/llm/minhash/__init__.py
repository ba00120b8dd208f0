"""Near-duplicate removal with MinHash bands and odd sketches. ``dedup`` is the entry point."""
