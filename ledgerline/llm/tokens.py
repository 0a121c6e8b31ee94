"""Byte-level BPE token ids."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
ADDED = {"<|endoftext|>": 50256}  # the vocabulary's token beyond the merged ones


@lru_cache(maxsize=1)
def encoding(tokenizer_dir: str) -> tiktoken.Encoding:
    """The vocabulary, read once per worker process."""
    with open(os.path.join(tokenizer_dir, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=ADDED)


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """Ids of a text as little-endian 32-bit numbers; an added token's string has the token's own id."""
    return np.array(encoding(tokenizer_dir).encode(text, allowed_special="all"), "<u4")
