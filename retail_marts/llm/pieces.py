"""Encoding texts with a tokenizer file by way of their distinct pieces.

A corpus repeats most of its words, and the tokenizers encode a word the same way wherever it
stands. So texts are cut at single spaces, each distinct piece is encoded once by the library,
and the results are put together again. A cut is only made between two characters that are not
white space, where the pre-tokenizers below always end a word: the ids equal those of the whole
text. Tokenizers with other rules get whole texts.

Most of the time of an encoding goes into tracking where each token came from. Byte-level pieces
of common characters are therefore cut into words here and given to the library's model directly.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space next to other white space is not a safe cut. RE2 pattern for Arrow, and the cut itself.
_UNSAFE = r"[\s\x0b\x1c-\x1f\x{85}\pZ] | [\s\x0b\x1c-\x1f\x{85}\pZ]"
_CUT = re.compile(r"(?<=\S) (?=\S)")

# Letters and marks whose class is the same in every Unicode version: ASCII, Latin, Cyrillic, dashes and quotes.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ"
_MARKS = r"!-/:-@\[-`{-~‐-‧"
_PLAIN = re.compile(rf" [{_LETTERS}0-9{_MARKS}][{_LETTERS}0-9{_MARKS}\t\n]*")
# The words of byte-level tokenizers, for plain pieces.
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|\s+(?!\S)|\s+")


def cut_prefix(tokenizer_json: str) -> str | None:
    """What a piece after a cut starts with, or None if texts must not be cut.

    Byte-level tokenizers keep the space at the start of the next word. Tokenizers whose split
    pattern removes white space drop it.
    """
    spec = json.loads(tokenizer_json)
    if any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"]):
        return None
    pre, normalizer = spec["pre_tokenizer"] or {}, spec["normalizer"]
    if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]:
        return " " if normalizer is None else None
    parts = pre.get("pretokenizers", [{}])
    drops_space = (parts[0].get("type") == "Split" and parts[0]["invert"]
                   and parts[0]["behavior"] == "Removed"
                   and parts[0]["pattern"].get("Regex", "").endswith(r"[^\s\p{L}\p{N}]+"))
    known = {"NFC", "Replace", "Lowercase"}
    steps = (normalizer or {}).get("normalizers", [])
    return "" if drops_space and {n["type"] for n in steps} <= known else None


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes batches of texts; remembers up to ``max_pieces`` distinct pieces between batches."""

    def __init__(self, path: str, max_pieces: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.prefix = cut_prefix(self.tokenizer.to_str())
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = byte_characters() | {0: "\0"}  # 0 parts the words
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.int64)  # sorted 64-bit hashes of the known pieces
        self.place = np.zeros(0, np.int64)  # where each one's ids are
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
        return flat, counts

    def _encode_plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain pieces of a byte-level tokenizer. Each starts with its only space."""
        text = "".join(pieces)
        if not pieces or any(t in text for t in self.added):
            return self._encode(pieces)
        words = "\0".join(_WORD.findall(text)).encode().decode("latin-1").translate(self.characters).split("\0")
        found = list(map(self.model.tokenize, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(map(attrgetter("id"), chain.from_iterable(found)), np.uint32, int(sizes.sum()))
        opens = np.fromiter((w[0] == self.characters[32] for w in words), bool, len(words))
        return flat, np.add.reduceat(sizes, np.flatnonzero(opens))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts and the number of pieces of each."""
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        if pc.any(unsafe).as_py():
            lists = [_CUT.split(t) for t in texts.to_pylist()]
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            return pa.array([p for ps in lists for p in ps], pa.large_string()), counts
        lists = pc.split_pattern(texts, " ")
        return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of the texts its place among the known pieces; pieces of each text."""
        texts = texts.cast(pa.large_string())
        pieces, counts = self._cut(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        if self.prefix:  # a text's first piece has no space before it, so it is another piece
            first = np.cumsum(counts) - counts
            opening = pc.take(pieces, pa.array(first)).dictionary_encode()
            codes = coded.indices.to_numpy().astype(np.int64)
            codes[first] = opening.indices.to_numpy() + len(distinct)
            distinct = pa.concat_arrays([
                pc.binary_join_element_wise(pa.scalar("", pa.large_string()), distinct,
                                            pa.scalar(self.prefix, pa.large_string())),
                opening.dictionary])
        else:
            codes = coded.indices.to_numpy()
        if len(self.known) + len(distinct) > self.max_pieces:
            self._forget()
        # As UTF-8, since the hashes of str are equal for some different texts ("ba" and U+6162).
        distinct = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, distinct), np.int64, len(distinct))
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, 0)[at] != hashes
        new |= at == len(self.known)
        where = np.append(self.place, 0)[at]
        if new.any():
            missing = np.flatnonzero(new)
            texts = np.array([p.decode() for p in distinct[missing]], object)
            plain = np.array([bool(self.prefix and _PLAIN.fullmatch(t)) for t in texts])
            parts = self._encode_plain(texts[plain].tolist()), self._encode(texts[~plain].tolist())
            ids, sizes = map(np.concatenate, zip(*parts))
            missing = np.concatenate([missing[plain], missing[~plain]])
            where[missing] = len(self.known) + np.arange(len(missing))
            missing = missing[np.argsort(hashes[missing])]
            self.place = np.insert(self.place, at[missing], where[missing])
            self.known = np.insert(self.known, at[missing], hashes[missing])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return where[codes], counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        if self.prefix is None:
            return self._encode(texts.to_pylist())[1]
        place, counts = self.places(texts)
        total = np.concatenate([[0], np.cumsum((self.ends[1:] - self.ends[:-1])[place])])
        stop = np.cumsum(counts)
        return total[stop] - total[stop - counts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        if self.prefix is None:
            return self._encode(texts.to_pylist())
        place, counts = self.places(texts)
        start, size = self.ends[:-1][place], (self.ends[1:] - self.ends[:-1])[place]
        total = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        stop = np.cumsum(counts)
        return flat, total[stop] - total[stop - counts]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return PieceEncoder(path)
