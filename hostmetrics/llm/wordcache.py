"""Token ids of whole texts by a tokenizer file, encoding every distinct word once.

A tokenizer of this kind first cuts a text into pieces and then encodes every
piece on its own.  No piece ever spans the point between a non-space and a
following white-space character, so the text may be cut there beforehand: the
words then repeat across the corpus, and only new ones go through the tokenizer.  Nor does a piece span the point
between a letter and a punctuation sign, so a word with such an ending takes the ids of the word and of the ending.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hostmetrics.llm.batches import take_ranges

#: White space outside ASCII blank, tab, line feed, form feed and return (and the mark used for cutting).
ODD_SPACE = "[\\x00\\x0b\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
ENDINGS = ".,;:!?"
#: Anything but single blanks and line feeds between words.
WIDE_SPACE = "[\\t\\f\\r]|[ \\n][ \\n]|[ \\n]$"
WORD_END = "([^ \\t\\n\\f\\r])([ \\t\\n\\f\\r])"
#: New words that go through the tokenizer as one text, which saves most of the cost of a call.
JOINED_WORDS = 256


class WordEncoder:
    """Encodes columns of texts; ``max_words`` bounds the words remembered between calls."""

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of text behind each id
        for token, number in vocabulary.items():
            self.widths[number] = len(token.removesuffix("</w>"))
        self.max_words = max_words
        self.index: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.used = np.zeros(0, bool)  # words met again after they were first encoded

    def _forget_rare(self) -> None:
        """Make room: only words that were met again since the last time stay."""
        kept = np.flatnonzero(self.used)
        if 2 * len(kept) > self.max_words:
            kept = kept[:0]
        words = list(self.index)
        self.index = {words[at]: i for i, at in enumerate(kept.tolist())}
        self.ids = take_ranges(self.ids, self.starts[kept], self.lengths[kept])
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.used = np.zeros(len(kept), bool)

    def _direct(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum())), lengths

    def _width(self, word: str) -> int:
        """Bytes of a word as the tokenizer sees it."""
        if self.ignores_case:
            word = word[1:]
            return len(word) if word.isascii() else len(unicodedata.normalize("NFC", word).lower().encode())
        return len(word) if word.isascii() else len(word.encode())

    def _single(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_direct`` for distinct words: those that begin with a blank are joined, and their ids told apart by width."""
        joined = [w for w in words if w[0:1] == " " and len(w) > 1 and not w[1].isspace() and not w[-1].isspace()]
        if len(joined) < len(words):
            known = set(joined)
            others = [w for w in words if w not in known]
            words[:] = joined + others
        else:
            others = []
        ids, _ = self._direct(["".join(joined[i : i + JOINED_WORDS]) for i in range(0, len(joined), JOINED_WORDS)])
        ends = np.cumsum(self.widths[ids])
        borders = np.cumsum(np.fromiter(map(self._width, joined), np.int64, len(joined)))
        last = np.searchsorted(ends, borders)
        if len(joined) and not (ends[-1] == borders[-1] and np.array_equal(ends[last], borders)):
            return self._direct(words)  # a character that changes its width
        lengths = np.diff(last, prepend=-1)
        if not others:
            return ids, lengths
        own, own_lengths = self._direct(others)
        return np.concatenate([ids, own]), np.concatenate([lengths, own_lengths])

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.used = np.concatenate([self.used, np.zeros(len(words), bool)])

    def _known(self, words: list[str]) -> np.ndarray:
        """Positions of distinct words in the memory, after encoding those that are new."""
        if len(self.index) > self.max_words:
            self._forget_rare()
        index, before = self.index, len(self.index)
        composed, parts, single = [], [], {}
        for word in words:
            if word not in index:
                stem = word.rstrip(ENDINGS)
                if len(stem) < len(word) and stem[-1:].isalpha():
                    composed.append(word)
                    parts += (stem, word[len(stem) :])
                else:
                    single[word] = None
        single.update((part, None) for part in parts if part not in index)
        if single:
            new = list(single)
            encoded = self._single(new)  # puts the words in the order of their ids
            self._remember(new, *encoded)
        if composed:
            at = np.fromiter(map(index.__getitem__, parts), np.int64, len(parts))
            lengths = self.lengths[at]
            self._remember(composed, take_ranges(self.ids, self.starts[at], lengths), lengths.reshape(-1, 2).sum(1))
        found = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        self.used[found[found < before]] = True
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has; a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        plain = pc.if_else(odd, "", texts)
        if self.ignores_case:
            plain = pc.ascii_lower(plain)  # fewer distinct words
        if pc.any(pc.match_substring_regex(plain, WIDE_SPACE)).as_py():
            marked = pc.replace_substring_regex(plain, WORD_END, "\\1\x00\\2")
        else:
            marked = pc.replace_substring(pc.replace_substring(plain, " ", "\x00 "), "\n", "\x00\n")
        words = pc.split_pattern(marked, "\x00")
        offsets = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        at = self._known(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self.lengths[at]
        ids = take_ranges(self.ids, self.starts[at], lengths)
        counts = np.diff(np.concatenate([[0], np.cumsum(lengths)])[offsets - offsets[0]])
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if len(rows):
            own, own_counts = self._direct(texts.take(pa.array(rows)).to_pylist())
            ids = np.insert(ids, np.repeat((np.cumsum(counts) - counts)[rows], own_counts), own)
            counts[rows] = own_counts
        del words, coded, at
        pa.default_memory_pool().release_unused()
        return ids, counts


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file; later tasks of the process find its memory filled."""
    return WordEncoder(path)
