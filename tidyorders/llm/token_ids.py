"""Token ids of texts under a byte-level vocabulary given as byte-pair ranks.

Such a vocabulary first splits a text, among others before a space that follows a letter, and
never looks across that border. So a text may be cut there, and the tokens of a word don't
depend on its neighbours. ``WordTokens`` encodes each word once and looks it up from then on.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken

from tidyorders.llm.flat_texts import SPACE, flat_bytes, pieces

#: How the byte-pair vocabulary splits a text before merging.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: White space by Unicode, at a length that the pattern's look-ahead can't take in at once.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")

#: What a byte does to the border behind it: visible ASCII closes a word, and so does the second
#: byte of a letter of two (0xC3 to 0xDF lead no white space).
OTHER, BLANK, CLOSES, CONTINUES, LEADS = range(5)
ROLES = np.full(256, OTHER, np.uint8)
ROLES[0x21:0x7F], ROLES[0x80:0xC0], ROLES[0xC3:0xE0], ROLES[SPACE] = CLOSES, CONTINUES, LEADS, BLANK


class ByteTokens:
    """Encodes texts with the ranks in ``data``, a file of base64 tokens and their ranks."""

    def __init__(self, data: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        #: The number of bytes of each token.
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens are ordinary text."""
        if len(text) < 20_000:
            return self.words.encode_to_numpy(text, disallowed_special=())
        found, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The pattern leaves the last space to the word that follows, and takes the others as one piece.
            end = space.end() - (space.end() < len(text))
            found += [self.words.encode_to_numpy(text[at : space.start()], disallowed_special=()), self.spaces.encode_to_numpy(text[space.start() : end], disallowed_special=())]
            at = end
        return np.concatenate([*found, self.words.encode_to_numpy(text[at:], disallowed_special=())])


def word_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts may be cut without changing their tokens, among them their ends (``offsets``)."""
    role = ROLES[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    blank = role[1:] == BLANK
    border[1:-1] |= blank & (role[:-1] == CLOSES)
    letters = np.flatnonzero(blank & (role[:-1] == CONTINUES))
    border[letters[role[np.maximum(letters - 1, 0)] == LEADS] + 1] = True
    return np.flatnonzero(border)


class WordTokens:
    """Encodes batches of texts, remembering the ids of every word."""

    def __init__(self, data: bytes, most_words: int = 500_000):
        self.tokens = ByteTokens(data)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: those that can stand in a row all at once, the others one by one."""
        row, single = [], []
        for word in words:
            (row if SPACE[word[0]] and 0x20 < word[-1] < 0x7F else single).append(word)
        try:
            ids = self.tokens.encode(b"".join(row).decode("utf-8"))
        except UnicodeDecodeError:
            row, single, ids = [], words, np.zeros(0, np.uint32)
        ends = np.searchsorted(np.cumsum(self.tokens.lengths[ids]), np.cumsum([len(word) for word in row])) + 1
        others = [self.tokens.encode(word.decode("utf-8", "replace")) for word in single]
        ends = np.concatenate((ends, len(ids) + np.cumsum([len(x) for x in others]))).astype(np.int64)
        self.numbers.update(zip(row + single, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ends = np.concatenate((self.ends, len(self.ids) + ends))
        self.ids = np.concatenate((self.ids, ids, *others)).astype(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (binary; null: empty) in one array, where each text begins, and where the last one ends."""
        data, offsets = flat_bytes(texts)
        borders = word_borders(data, offsets)
        words = pieces(data, borders).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.numbers) > self.most_words:
            self._forget()  # forgotten words are encoded again
        self._learn([word for word in distinct if word not in self.numbers])
        number = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        # Each word's ids as one binary value, so that a single take strings them together.
        found = pieces(self.ids.view(np.uint8), 4 * self.ends).take(pa.array(number))
        ids, until = flat_bytes(found)
        return ids.view(np.uint32), until[np.searchsorted(borders, offsets)] // 4
