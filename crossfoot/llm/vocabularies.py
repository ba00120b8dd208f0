"""Path resolution for the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder`` (default ``$TOKENIZER_DIR``). The file is read on the driver."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)
