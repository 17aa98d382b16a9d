"""Turn whole texts into token ids, word by word, remembering the words seen before.

The tokenizer must drop white space and never join words across it.  A word then has the same
ids wherever it stands, and has to be tokenised only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shopledger.llm.words import WHITE_SPACE, Words, find_words, text_bytes

#: Words of consecutive texts looked up together.
WORDS_AT_ONCE = 1_000_000


class WordTokens:
    """Token ids of the words seen so far, in arrays sorted by the hash of the word.

    ``tokenise`` gives the ids of distinct words, one after another, and how many each has.
    A full memory starts afresh.
    """

    def __init__(self, tokenise: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_words: int = 2_000_000):
        self.tokenise = tokenise
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros((2, 0), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.tokenise(words)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        # All at once: a task that fails half-way must not leave the next one a torn memory.
        self.hashes, self.starts, self.sizes, self.ids = (
            np.insert(self.hashes, at, hashes),
            np.insert(self.starts, at, starts),
            np.insert(self.sizes, at, sizes),
            np.concatenate([self.ids, ids.astype(np.uint32)]),
        )

    def _encode(self, data: np.ndarray, parts: list[Words], first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts from ``first`` to before ``last``, one after another, and where each text ends."""
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(last - first, np.int64)
        row, start, end, hashes = (np.concatenate([getattr(p, n) for p in parts]) for n in ("row", "start", "end", "hash"))
        if len(self.hashes) > self.most_words:
            self._forget()
        distinct, found, word = np.unique(hashes, return_index=True, return_inverse=True)
        new = found[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(new):
            low = int(start[0])
            text = data[low : int(end[-1])].tobytes()
            spans = zip((start[new] - low).tolist(), (end[new] - low).tolist())
            self._learn(hashes[new], [text[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.hashes, distinct)
        counts = self.sizes[known][word]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.starts[known][word] - (ends - counts), counts)]
        per_text = np.bincount(row - first, weights=counts, minlength=last - first).astype(np.int64)
        return ids, np.cumsum(per_text)

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Some texts at a time: the first, the one after the last, all their ids, and where each text ends."""
        data, offsets = text_bytes(texts)
        held: list[Words] = []
        done = 0
        for part in find_words(data, offsets, WHITE_SPACE):
            held.append(part)
            if sum(len(p.hash) for p in held) >= WORDS_AT_ONCE:
                upto = int(part.row[-1]) + 1
                yield done, upto, *self._encode(data, held, done, upto)
                held, done = [], upto
        if done < len(texts):
            yield done, len(texts), *self._encode(data, held, done, len(texts))
