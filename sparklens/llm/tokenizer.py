"""Reading byte-level BPE vocabularies in the ``tokenizers`` library's JSON format."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

#: Splits text into the pieces within which byte pairs merge.
SPLIT = r" ?\p{L}++|'(?:[sdmt]|ll|ve|re)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """The 50,257-token vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the others for the
    characters from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the tokens, which are also their merge order, and of the special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_letters()
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}, special


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    ranks, special = read_vocabulary(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
