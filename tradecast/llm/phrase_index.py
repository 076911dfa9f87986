"""A compressed full-text index over word numbers, searched for many phrases at once.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix, plus
every ``SAMPLE``-th suffix position.  A phrase is searched from its last word to
its first; each step narrows the range of suffixes that begin with the words so
far.  All phrases of one length advance together in arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class PhraseIndex:
    """Searches a sequence of non-negative word numbers."""

    def __init__(self, words: np.ndarray):
        text = np.append(words.astype(np.int64) + 1, 0)
        order = suffix_order(text)
        transformed = text[order - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (transformed >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int((~ones).sum())))
            transformed = np.concatenate([transformed[~ones], transformed[ones]])
        self.sampled = order % SAMPLE == 0
        self.rank = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def _step(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes that start with ``word`` and go on with one before row ``at`` end."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            high = (word >> bit & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            at = np.where(high, zeros + ones[at], at - ones[at])
        return self.before[word] + at - start

    def _word_at(self, row: np.ndarray) -> np.ndarray:
        word = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            high = ones[row + 1] > ones[row]
            word |= high.astype(word.dtype) << bit
            row = np.where(high, zeros + ones[row], row - ones[row])
        return word

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases (one per row): phrase numbers and positions."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        live = np.flatnonzero((phrases + 2 < len(self.before)).all(axis=1))
        for column in phrases.T[::-1]:
            word = column[live].astype(np.int64) + 1
            low[live], high[live] = self._step(word, low[live]), self._step(word, high[live])
            live = live[low[live] < high[live]]
        count = high[live] - low[live]
        phrase = np.repeat(live, count)
        row = np.repeat(low[live] - np.cumsum(count) + count, count) + np.arange(len(phrase))
        back = np.zeros_like(row)
        lost = np.flatnonzero(~self.sampled[row])
        while len(lost):
            row[lost] = self._step(self._word_at(row[lost]), row[lost])
            back[lost] += 1
            lost = lost[~self.sampled[row[lost]]]
        return phrase, self.positions[self.rank[row]] + back


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    The text must end in its only smallest number.
    """
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        keys = rank * (len(text) + 1) + after
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank[order] = new
        length *= 2
        if new[-1] == len(text) - 1 or length >= len(text):
            return order
