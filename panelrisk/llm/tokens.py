"""Token ids of whole texts, with the ids of frequent words kept at hand."""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from panelrisk.llm.texts import Texts, hash_ranges

WORD_BPE = "word_bpe_49k.json"

# Marks that often close a word; the tokenizer keeps a run of them apart from letters.
MARKS = ".,;:!?*#$%&-_"

# Text encoded at once: the more, the fewer repeats of a word are looked up.
ENCODE_BYTES = 4 << 20


def tokenizer_file(name: str = WORD_BPE) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words, one after the other, so each
    different word needs encoding once. As a dictionary it holds the ids of the words
    (UTF-8) met so far, up to ``max_words``; rarer words are then encoded whenever a
    batch brings them.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        self.max_words = max_words
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # How the tokenizer writes each byte of a letter, asked of letters that cover
        # every first and every following byte of UTF-8.
        codes = [*range(0x41, 0x800), *range(0x800, 0x10000, 0x400), *range(0x10000, 0x110000, 0x10000)]
        self.byte_names: dict[int, str] = {}
        for letter in map(chr, codes):
            if letter.isalpha() and (pieces := split(letter)):
                self.byte_names.update(zip(letter.encode(), pieces[0][0]))

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """A run of letters and the marks behind it are separate pieces to the tokenizer."""
        letters = word.rstrip(MARKS)
        # Some letters turn into a letter and a mark in lower case, which then joins the marks behind it.
        if not letters.lower().isalpha():
            return self._plain(word)
        if letters != word:
            return self[letters.encode()] + self[word[len(letters) :].encode()]
        if word.isascii():
            piece = word.lower()
        elif "Σ" in word or not unicodedata.is_normalized("NFC", word):
            return self._plain(word)
        else:
            names = [self.byte_names.get(b) for b in word.lower().encode()]
            if None in names:
                return self._plain(word)
            piece = "".join(names)
        return array("I", [token.id for token in self.pieces(piece)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._word(word.decode())
        if len(self) < self.max_words:
            self[word] = ids
        return ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (one more entry for the end)."""
        data = texts.data
        starts, ends = texts.runs((data != 0x20) & (data != 0x0A))
        _, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = [self[raw[a:b]] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        n_ids = sizes[which]
        total = np.concatenate([[0], np.cumsum(n_ids)])
        source = np.arange(total[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - total[:-1], n_ids)
        ids = np.frombuffer(b"".join(found), np.uint32)[source] if len(found) else np.zeros(0, np.uint32)
        return ids, total[np.searchsorted(starts, texts.offsets)]

    def documents(self, texts: Texts) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in native (little-endian) order."""
        ids, offsets = self.encode(texts)
        return [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, shared by the tasks that run in it."""
    return WordEncoder(path)
