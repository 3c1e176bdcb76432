"""Byte-level BPE token ids of whole texts, remembered by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The split pattern that belongs to the vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The separators U+001C to U+001F are white space to Python but not to the pattern above.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"(?:\S|[\x1c-\x1f])"
_words = re.compile(rf" ?{_OTHER}+|{_SPACE}+(?!{_OTHER})|{_SPACE}+").findall
_REMEMBERED = 1_000_000
# Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50,257-id byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds(dict):
    """Ids of a word with its leading space, as little-endian 16-bit numbers; encodes missing words.

    The tokenizer never joins characters across the start of such a word, so the ids of a text are
    those of its words in a row. Only added tokens, such as ``<|endoftext|>``, may lie anywhere; a
    text with one is encoded as a whole by the tokenizer itself. Words are encoded by tiktoken with
    the same vocabulary, whose ids are in the order of its merges: the ids are equal and come sooner.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        added = (re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values())
        self._added = re.compile("|".join(added) or "(?!)").search

        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(_BYTES.__getitem__, token)): i for token, i in vocabulary.items() if not self._added(token)}
        self._encode = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = array("H", self._encode(word)).tobytes()
        if len(word) < 50:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """Ids of the whole text, two bytes each; none for null."""
        text = text or ""
        if self._added(text):
            return array("H", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, _words(text)))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this process."""
    return WordIds(path)
