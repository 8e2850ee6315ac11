"""Byte-level BPE vocabularies: loading, splitting a text into words, merge rules."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import regex

#: The split of byte-level BPE: contractions, letters, numbers, other signs, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: The characters of ``\p{White_Space}``, as a class that the plain ``re`` module knows.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The same split in the plain ``re`` module, three times as fast. Its classes of letters and
#: numbers differ in some characters, all of which ``UNUSUAL`` matches.
PLAIN_SPLIT = re.compile(
    rf" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\w{_WHITE}]|_)+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
UNUSUAL = re.compile("[\xb2\xb3\xb9\xbc-\xbe\u0250-\u1fff\u2065-\u209f\u20c0-\U0010ffff]")


def split_words(text: str) -> list[str]:
    """The words of a text without special strings."""
    plain = text.isascii() or not UNUSUAL.search(text)
    return (PLAIN_SPLIT if plain else SPLIT).findall(text)


ID_BITS = 24


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printable_bytes() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge rules by pair of ids, the bytes of each id, and special strings."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids: dict[str, int] = spec["model"]["vocab"]
        to_byte = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [0] * 256
        for char, b in to_byte.items():
            self.byte_ids[b] = ids[char]
        #: Rank of the merge rule of two adjacent ids, by ``left << ID_BITS | right``.
        self.ranks: dict[int, int] = {}
        #: The id that the rule of each rank makes.
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << ID_BITS | ids[right]] = rank
            self.merged.append(ids[left + right])

    def pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text cut at special strings: (ordinary text, None) or (special string, its id)."""
        if not any(s in text for s in self.special):
            yield text, None
            return
        cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        for part in cut.split(text):
            if part:
                yield part, self.special.get(part)
