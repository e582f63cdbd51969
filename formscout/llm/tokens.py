"""Public byte-level vocabularies, read from the file formats they are published in."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How these vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Blanks in a row from which a text is encoded in pieces: the splitting pattern fails on a million.
BLANK_RUN = 50_000

_encoders: dict[str, tiktoken.Encoding] = {}
_tokenizers: dict[str, Tokenizer] = {}


def byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file, whose ids follow its merges' order.

    Such files write bytes as printable characters: a printable Latin-1 byte as itself, the
    others as the characters from code point 256 on. Special tokens keep their ids.
    """
    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        _encoders[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def rank_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file: a Base64 token and its rank on each line."""
    if path not in _encoders:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encoders[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encoders[path]


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids that a tokenizer's JSON file gives a text. A text that the fast encoder cannot
    split, such as one with a million blanks in a row, goes to the file's own tokenizer."""
    try:
        return byte_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        if path not in _tokenizers:
            _tokenizers[path] = Tokenizer.from_file(path)
        return np.array(_tokenizers[path].encode(text, add_special_tokens=False).ids, np.uint32)


def plain_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text without special tokens; very long runs of blanks are cut."""
    try:
        return encoder.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        pieces = re.split(rf"(\s{{{BLANK_RUN}}})", text)
        return np.concatenate([encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces])
