"""Subword tokenisation with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

from riskloom.errors import InputError

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Encode each word separately, and split very long words into chunks, because BPE merging takes quadratic time.
_PRETOKENIZE_PATTERN = r" [^ ]{0,64}|[^ ]{1,64}"


@dataclass(frozen=True)
class SubwordVocabulary:
    """Maps token ids to byte strings. One extra id, the last, is the end-of-text token."""

    pieces: tuple[bytes, ...]

    @property
    def end(self) -> int:
        return len(self.pieces)

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.end)

    def encode(self, text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and word boundary offsets. Each word must be preceded by a single space."""
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        token_ids = encoding.encode_to_numpy(
            text_bytes.decode(errors="replace"), disallowed_special=()
        )
        return token_ids.astype(self.dtype), self.word_bounds(token_ids)

    def word_bounds(self, token_ids: np.ndarray) -> np.ndarray:
        is_word_start = np.array([piece.startswith(b" ") for piece in self.pieces])
        return np.append(np.flatnonzero(is_word_start[token_ids]), len(token_ids))


def load_subwords(path: str | None = None) -> SubwordVocabulary:
    """Load a tiktoken-format rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("pass the path of a vocabulary file, or set TOKENIZER_DIR")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranked_pieces = sorted(
        (int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines)
    )
    return SubwordVocabulary(tuple(piece for _, piece in ranked_pieces))
