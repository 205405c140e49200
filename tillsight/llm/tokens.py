"""Token ids of texts by a byte-level BPE vocabulary file, cached by stretches between single spaces."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHE_ENTRIES = 400_000
LONGEST_CACHED = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeEncoder(dict):
    """Maps a stretch of text, read with a space before it, to its ids as little-endian bytes.

    A space between two other characters always starts a new pre-token, so a
    text may be cut there and the ids of its stretches joined. The file's added
    tokens have their own ids wherever a text holds them, and are cut out first.
    The ids equal those of the file's own tokenizer, which adds none by itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            contents = json.load(file)
        vocab, added = contents["model"]["vocab"], {t["content"]: t["id"] for t in contents.get("added_tokens", ())}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in added and all(c in symbols for c in token)}
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.dtype("<u2" if max(*ranks.values(), *added.values()) < 1 << 16 else "<u4")
        self.added = {token: np.array([i], self.dtype).tobytes() for token, i in added.items()}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    def direct(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), self.dtype).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        ids = self.direct(f" {stretch}")
        if len(stretch) <= LONGEST_CACHED:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        parts = self.cuts.split(text) if self.cuts else [text]
        return b"".join([self.added[part] if i % 2 else self.between(part) for i, part in enumerate(parts)])

    def between(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        first, *rest = re.split(r"(?<=\S) (?=\S)", text) if re.search(r"\s\s", text) else text.split(" ")
        return self.direct(first) + b"".join([self[stretch] for stretch in rest])


@functools.cache
def encoder(path: str | None = None) -> BpeEncoder:
    """The encoder of a vocabulary file, by default that in the folder TOKENIZER_DIR; loaded once in each process."""
    return BpeEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
