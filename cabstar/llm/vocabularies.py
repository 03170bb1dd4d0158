"""Locate the vocabulary files of public tokenizers. They are read once and then broadcast."""

import os
from pathlib import Path

from cabstar.errors import SetupError


def vocabulary_file(filename: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in `directory`, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory) / filename
