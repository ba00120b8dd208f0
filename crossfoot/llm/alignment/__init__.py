"""Align two tokenizers' output and count token id pairs that share an end offset. ``links`` is the entry point."""
