"""Byte-level BPE encoding of whole texts, with a cache of word encodings."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The encoder never merges across these cuts: a word starts at its leading space,
# letters end before a full stop or comma, and of several blanks the last goes with
# what follows.
_WORDS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[ \n.,]|\Z)| ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]")
_OTHER_BLANKS = re.compile(r"[^\S \n]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordCache(dict):
    """Packed ids by word; emptied when full, so its memory is bounded."""

    def __init__(self, encode, entries: int = 400_000, longest: int = 40):
        super().__init__()
        self._encode, self._entries, self._longest = encode, entries, longest

    def __missing__(self, word: str) -> bytes:
        packed = array("I", self._encode(word)).tobytes()
        if len(word) <= self._longest:
            if len(self) >= self._entries:
                self.clear()
            self[word] = packed
        return packed


class TextEncoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` byte-level BPE file.

    Ids are packed as little-endian unsigned 32-bit integers.  Strings of special
    tokens in a text are ordinary text to ``encode``; ``encode_special`` gives them
    their ids.  ``size`` is the first id that the vocabulary does not use.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"].get("type", "BPE") != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        special = {t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.size = max(*special, *ranks.values()) + 1 if special else max(ranks.values()) + 1
        self._core = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._words = _WordCache(self._core.encode_ordinary)
        self._special = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}
        self._cuts = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self._special, key=len, reverse=True)) or "(?!)")

    def encode(self, text: str) -> bytes:
        if _OTHER_BLANKS.search(text):
            return array("I", self._core.encode_ordinary(text)).tobytes()
        return b"".join(map(self._words.__getitem__, _WORDS.findall(text)))

    def encode_special(self, text: str) -> bytes:
        if not any(s in text for s in self._special):
            return self.encode(text)
        parts = filter(None, self._cuts.split(text))
        return b"".join(self._special.get(part) or self.encode(part) for part in parts)

    def decode(self, packed: bytes) -> str:
        return self._core.decode_bytes(array("I", packed)).decode("utf-8")


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return TextEncoder(path)
