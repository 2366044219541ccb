"""Tokenisation with a byte-level BPE read from a file of ranks."""

from __future__ import annotations

import base64
import functools

import numpy as np
import tiktoken

#: The byte-level BPE's split pattern, and the id of its one special token.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@functools.cache
def load_bpe(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per worker process."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def token_ids(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text; a special token spelled out in it becomes its own id."""
    return bpe.encode_to_numpy(text, allowed_special="all")
