"""Token ids of whole texts with a public byte-level BPE tokenizer.

Most words of a corpus come back again and again, so texts are cut at single
spaces and line breaks, each distinct word is encoded once, and a text's ids
are put together from a memo.  Such cuts never fall inside a token, because the
tokenizer's own pre-tokenizer starts a new unit at white space.  Texts in which
white space runs together are encoded as a whole.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def to_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    ids = tuple(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


def units_of(text: str) -> list[str]:
    """The words of a text as memo keys.

    A key stands for a space and itself; keys that start with a line break
    stand for themselves, and the first word, which has no space before it, is
    marked with one.
    """
    units = text.replace("\n", " \n").split(" ")
    units[0] = " " + units[0]
    return units


def unit_text(key: str) -> str | None:
    """The text that a memo key stands for; None if the text can't be cut there."""
    text = key[1:] if key[0:1] == " " else key if key[0:1] == "\n" else " " + key
    return None if not text or text[-1].isspace() else text


class WordMemo:
    """Puts the ids of texts together from the ids of their words.

    ``encode_units`` gives the ids (as bytes) of many distinct words at once,
    ``encode_text`` those of one text that can't be cut into words.  The memo is
    emptied when it holds ``limit`` words, which bounds its memory.
    """

    def __init__(
        self,
        encode_units: Callable[[list[str]], list[bytes]],
        encode_text: Callable[[str], bytes],
        limit: int = 600_000,
    ):
        self.encode_units = encode_units
        self.encode_text = encode_text
        self.limit = limit
        self.ids: dict[str, bytes | None] = {}

    def encode(self, texts: list[str | None], at_once: int = 256) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        out: list[bytes] = []
        for at in range(0, len(texts), at_once):
            part = [text or "" for text in texts[at : at + at_once]]
            units = [units_of(text) for text in part]
            if len(self.ids) > self.limit:
                self.ids.clear()
            new = list(set().union(*units).difference(self.ids))
            known = {key: text for key in new if (text := unit_text(key)) is not None}
            self.ids.update(dict.fromkeys(new))
            self.ids.update(zip(known, self.encode_units(list(known.values()))))
            for text, keys in zip(part, units):
                try:
                    out.append(b"".join(map(self.ids.__getitem__, keys)))
                except TypeError:  # a key without ids: white space runs together
                    out.append(self.encode_text(text) if text else b"")
        return out


def byte_alphabet() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


#: A line break or space, a Latin word and closing punctuation: three pieces at most.
PLAIN_WORD = re.compile("(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,!?;:]*)")


class WordTokenizer(dict):
    """``Tokenizer.encode(text, add_special_tokens=False)`` for many texts, by way of their words.

    The mapping itself is the memo: a key that is missing is encoded on first use.
    """

    def __init__(self, path: str, limit: int = 800_000):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        spec = json.loads(self.tokenizer.to_str())
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level tokenizers without a normalizer can be used by word")
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = byte_alphabet()
        self.limit = limit

    def encode_text(self, text: str) -> bytes:
        return to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, key: str) -> bytes | None:
        text = unit_text(key)
        if text is None:
            ids = None
        elif plain := PLAIN_WORD.fullmatch(text):
            merge, alphabet = self.merge, self.alphabet
            ids = to_bytes(
                token.id
                for piece in plain.groups()
                if piece
                for token in merge(piece.encode().decode("latin-1").translate(alphabet))
            )
        else:
            ids = self.encode_text(text)
        self[key] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        out = []
        for text in texts:
            if len(self) > self.limit:
                self.clear()
            try:
                out.append(b"".join(map(self.__getitem__, units_of(text))) if text else b"")
            except TypeError:  # a key without ids: white space runs together
                out.append(self.encode_text(text))
        return out


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This Python worker's tokenizer; its memo serves all tasks that the worker runs."""
    return WordTokenizer(path)
