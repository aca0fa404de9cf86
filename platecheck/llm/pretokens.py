"""Tokenizing through a table of pre-tokens instead of whole texts.

Byte-pair encoders merge only inside pre-tokens, and most pre-tokens repeat.
So a text is split, each piece is looked up, and only unseen pieces go to the
tokenizer.  Texts with characters on which Python's and the tokenizer's
splitting could differ, or with a special token's string, go there whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Encoding, Tokenizer

#: Digits and fractions that count as numbers, though Python's \w has them among letters.
_NUMERIC = "²³¹¼½¾"
_LETTERS, _NUMBERS = rf"[^\W\d_{_NUMERIC}]", rf"[\d{_NUMERIC}]"
_OTHERS = r"(?:[^\w\s]|_)+"
#: How a word-level vocabulary splits texts in lower case.
WORD_LEVEL = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{_LETTERS}+|{_NUMBERS}|{_OTHERS}")
#: Characters outside Latin scripts and common punctuation, and those with odd case or space rules.
_UNSURE = re.compile(r"[\x1c-\x1f\u0130\u0149\u0250-\u200f\u2028-\U0010ffff]")


def vocabulary_path(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Splitter(NamedTuple):
    """How a vocabulary's tokenizer normalises and splits plain texts."""

    pattern: re.Pattern
    lower: bool

    def split(self, text: str) -> list[str]:
        return self.pattern.findall(text.lower() if self.lower else text)


class PretokenTable(dict):
    """Pre-token to ``value`` of its encoding; unseen ones are encoded when first met.

    Starts from ``known`` and holds up to ``room`` further entries, then
    forgets those.  Each worker process has its own.
    """

    def __init__(self, path: str, splitter: Splitter, value: Callable[[Encoding], object], known: dict | None = None, room: int = 300_000):
        super().__init__(known or {})
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter, self.value, self.known, self.most = splitter, value, known or {}, len(known or {}) + room
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None

    def __missing__(self, piece: str):
        self[piece] = value = self.whole(piece)
        return value

    def whole(self, text: str):
        return self.value(self.tokenizer.encode(text, add_special_tokens=False))

    def values(self, text: str) -> Iterable:
        """The values of the text's pieces, in order."""
        if _UNSURE.search(text) or self.special and self.special.search(text):
            return [self.whole(text)]
        if len(self) > self.most:
            self.clear()
            self.update(self.known)
        return map(self.__getitem__, self.splitter.split(text))


def _byte_of_character() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Visible Latin-1 characters stand for their own code; the others, in
    order, are written with the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelEncoder:
    """Token ids of texts by a byte-level vocabulary file, as little-endian 32-bit numbers.

    Plain texts go through tiktoken, which is several times as fast and gives
    the same ids if these ascend with the merges; others, and all texts of
    other vocabularies, go through the file's own tokenizer.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        special = {t.content: k for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.fast = None
        if merged == sorted(merged) and merged[:1] > [255]:
            byte = _byte_of_character()
            ranks = {bytes(byte[c] for c in piece): k for piece, k in model["vocab"].items() if piece not in special}
            self.fast = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.fast is None or _UNSURE.search(text) or self.special.search(text):
            return self.exact(text)
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
        except ValueError:
            # Its pattern gives up on runs of about a million white-space characters.
            return self.exact(text)
