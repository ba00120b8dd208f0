"""The prefix trie of conversations. ``prefixes`` is the entry point."""
