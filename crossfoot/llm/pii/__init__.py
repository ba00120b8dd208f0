"""Replace personally identifiable information (PII) with surrogates. ``replace`` is the entry point."""
