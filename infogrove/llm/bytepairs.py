"""Byte-pair token ids from a tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE tokenizers: contractions, words, numbers, other signs, white space.
SPLIT = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_pair_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json``.

    Its vocabulary spells bytes as printable characters: printable Latin-1 bytes
    stand for themselves, the others are numbered from U+0100.  The ids equal
    those of the ``tokenizers`` library on the same file, at several times its
    speed.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items()
             if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=4)
def library_tokenizer(path: str, plain: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def token_ids(text: str | None, path: str, plain: bool = False) -> np.ndarray:
    """Token ids (uint32) of a whole text; a null text is empty.

    Names of special tokens in the text are those tokens, or plain text if
    ``plain`` is set.  The fast encoder gives up on very long runs of white space;
    such a text is left to the ``tokenizers`` library.
    """
    if not text:
        return np.empty(0, np.uint32)
    special = {"allowed_special": set(), "disallowed_special": ()} if plain else {"allowed_special": "all"}
    try:
        return byte_pair_encoding(path).encode_to_numpy(text, **special)
    except ValueError:
        return np.array(library_tokenizer(path, plain).encode(text, add_special_tokens=False).ids, np.uint32)
