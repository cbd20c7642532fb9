"""Byte-level BPE tokenizer vocabulary, loaded from a file of token ranks."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the default vocabulary. BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line.

        ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR``
        environment variable. The file only needs to exist on the driver.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
        )
        entries = (
            line.split()
            for line in vocab_path.read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )
