"""Score texts for insults with a subsequence string-kernel support vector machine.

The kernel compares words by their subsequences of three letters.  Letters further
apart weigh less, so a word with inserted characters stays close to the word it hides.
Punctuation inside words is skipped, digits count as the letters they imitate, and
letters set apart by spaces are read as one word.  The kernel is approximated on
landmark words (Nystroem), which makes the machine linear; its weights are then folded
into one weight per subsequence.  A text is as toxic as its most toxic word.

Labels say that a text holds an insult, not which word it is.  So training starts with
the words that tell toxic texts apart best, and then picks each text's most toxic word
anew after each fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table
from shopledger.llm.words import WHITE_SPACE, Words, all_words, find_words, text_bytes
from shopledger.llm.worker_memory import return_memory, returns_memory

DECAY = 0.6
LANDMARKS = 300
#: Labelled texts of each class used for training, at most.
TRAINING_TEXTS = 1500
#: Projected values, and pairs of text and word, worked on together.
VALUES_AT_ONCE = 100_000
#: Words of the training texts scored at once.
WORDS_AT_ONCE = 20_000
_MARK = 31
_IMITATED = dict(zip("0134578", "oieastb"))


def _symbol(byte: int) -> int:
    char = _IMITATED.get(chr(byte), chr(byte).lower())
    if "a" <= char <= "z":
        return ord(char) - 96
    return 27 + byte % 4 if 0x80 <= byte < 0xC0 else 0


_SYMBOLS = np.array([_symbol(b) for b in range(256)])


def _letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the words, each between two marks, and the word that each belongs to."""
    sizes = end - start + 2
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) - 1
    inside = (at >= 0) & (at < (sizes - 2)[word])
    symbols = np.full(len(word), _MARK)
    symbols[inside] = _SYMBOLS[data[(start[word] + at)[inside]]]
    return symbols[symbols > 0], word[symbols > 0]


def _subsequences(symbols: np.ndarray, word: np.ndarray):
    """Word, code and weight of every subsequence of three letters, gap by gap."""
    for first in range(1, 5):
        for second in range(1, 6 - first):
            reach = first + second
            own = np.flatnonzero(word[reach:] == word[:-reach]) if len(word) > reach else np.zeros(0, int)
            code = symbols[own] << 10 | symbols[own + first] << 5 | symbols[own + reach]
            yield word[own], code, DECAY ** (reach - 2)


def _project(letters: tuple[np.ndarray, np.ndarray], words: int, weights: np.ndarray) -> np.ndarray:
    """Normalised subsequence vectors of the words times a matrix of weights by subsequence.

    Blocks of words bound the memory.
    """
    symbols, owner = letters
    projected = np.zeros((words, *weights.shape[1:]))
    block = max(VALUES_AT_ONCE // max(weights[0].size, 1), 1)
    for low in range(0, words, block):
        total = projected[low : low + block]
        own = slice(*np.searchsorted(owner, [low, low + len(total)]))
        norm = np.full(len(total), 1e-9)
        for word, code, weight in _subsequences(symbols[own], owner[own] - low):
            norm += np.bincount(word, minlength=len(total)) * weight**2
            if weights.ndim == 1:
                total += np.bincount(word, weights[code], len(total)) * weight
            else:
                np.add.at(total, word, weights[code] * weight)
        total /= np.sqrt(norm).reshape(-1, *[1] * (weights.ndim - 1))
    return projected


def _word_letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return _letters(np.frombuffer(b"".join(words), np.uint8), np.r_[0, ends[:-1]].astype(np.int64), ends)


def _spaced_words(data: np.ndarray, words: Words) -> list[tuple[int, bytes]]:
    """Row and joined letters of each run of three or more words of one letter."""
    single = (words.end - words.start == 1).astype(np.int8)
    edges = np.diff(np.r_[0, single, 0])
    found = []
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        for row in np.unique(words.row[a:b]) if b - a > 2 else ():
            own = words.start[a:b][words.row[a:b] == row]
            if len(own) > 2:
                found.append((int(row), data[own].tobytes()))
    return found


@dataclass
class InsultModel:
    """One weight per subsequence, and the margin from which a text counts as toxic."""

    weights: np.ndarray
    threshold: float = 0.0

    def word_margins(self, words: list[bytes]) -> np.ndarray:
        return _project(_word_letters(words), len(words), self.weights)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; texts without words score lowest."""
        data, offsets = text_bytes(texts)
        margin = np.full(len(texts), -2.0)
        for words in find_words(data, offsets, WHITE_SPACE, fold_case=True):
            _, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
            letters = _letters(data, words.start[first], words.end[first])
            np.maximum.at(margin, words.row, _project(letters, len(first), self.weights)[word])
            if spaced := _spaced_words(data, words):
                np.maximum.at(margin, [r for r, _ in spaced], self.word_margins([w for _, w in spaced]))
        return 1 / (1 + np.exp(-8 * (margin - self.threshold)))


def _support_vectors(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        active = labels * (features @ weights) < 1
        own = features[active] * importance[active, None]
        step = np.linalg.solve(own.T @ features[active] + 0.1 * np.eye(len(weights)), own.T @ labels[active])
        if np.allclose(step, weights, atol=1e-6):
            break
        weights = step
    return weights


def _telling_fragments(symbols: np.ndarray, word: np.ndarray, pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each word, how much more often toxic texts hold its most telling four letters."""
    own = np.flatnonzero(word[3:] == word[:-3])
    code = symbols[own] << 15 | symbols[own + 1] << 10 | symbols[own + 2] << 5 | symbols[own + 3]
    word = word[own]
    words = pairs[1].max() + 1
    bounds = np.searchsorted(word, np.arange(words + 1))
    seen, clean = np.zeros((2, 1 << 20))
    texts = np.flatnonzero(np.diff(pairs[0], prepend=-1))
    # Whole texts at a time, so that each counts a fragment once.
    cuts = np.unique(texts[np.searchsorted(texts, np.arange(0, pairs.shape[1], VALUES_AT_ONCE), "right") - 1])
    for text, own in zip(np.split(pairs[0], cuts[1:]), np.split(pairs[1], cuts[1:])):
        sizes = np.diff(bounds)[own]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(bounds[own], sizes)
        held = np.unique(np.repeat(text, sizes) << 20 | code[at])
        toxic = labels[held >> 20]
        seen += np.bincount(held & 0xFFFFF, toxic, 1 << 20)
        clean += np.bincount(held & 0xFFFFF, 1 - toxic, 1 << 20)
    # Twice as often as in clean texts, and in a few texts at least, gives a margin above 0.
    expected = clean * (labels.sum() / (1 - labels).sum())
    telling = np.log((seen + 0.01) / (2 * expected + 3))
    best = np.full(words, -10.0)
    np.maximum.at(best, word, telling[code])
    return best


def _disguised(word: bytes, random: np.random.Generator) -> bytes:
    """The word with a letter inserted somewhere inside."""
    at = int(random.integers(1, max(len(word), 2)))
    return word[:at] + bytes([int(random.integers(97, 123))]) + word[at:]


def fit_insults(texts: list[str | None], toxic: list[int]) -> InsultModel:
    """Learn from texts labelled 1 (holds an insult) or 0."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    found = all_words(data, offsets, WHITE_SPACE, fold_case=True)
    labels = np.array(toxic)
    _, first, word = np.unique(found.hash, return_index=True, return_inverse=True)
    if len(np.unique(labels)) < 2 or not len(first):
        return InsultModel(np.zeros(1 << 15), 0.0 if labels.any() else 1.0)
    pairs = np.stack(np.divmod(np.unique(found.row * len(first) + word), len(first)))
    in_clean = np.bincount(pairs[1], 1 - labels[pairs[0]], len(first))
    start, end = found.start[first], found.end[first]
    del found, word
    spell = lambda chosen: _letters(data, start[chosen], end[chosen])
    telling = _telling_fragments(*spell(np.arange(len(first))), pairs, labels)
    return_memory()
    in_toxic = np.bincount(pairs[1], labels[pairs[0]], len(first))
    suspects = (telling > 0) & (in_toxic > in_clean)
    margins = telling

    bounds = np.searchsorted(pairs[0], np.unique(pairs[0]))
    random = np.random.default_rng(0)
    landmark_map, model = None, None
    for _ in range(3):
        # The most toxic word of each text, and other words of clean texts.
        best = np.maximum.reduceat(margins[pairs[1]], bounds)
        top = np.flatnonzero(margins[pairs[1]] == np.repeat(best, np.diff(np.append(bounds, len(pairs[1])))))
        witness = pairs[1][top[labels[pairs[0][top]] == 1]]
        clean = np.unique(np.r_[pairs[1][top[labels[pairs[0][top]] == 0]], random.choice(np.flatnonzero(in_clean > 0), 6000)])
        # Labels err: a text without any word that stands out teaches nothing.
        seen = np.bincount(witness, minlength=len(first))
        positive = np.flatnonzero((margins > 0) & (seen > in_clean))
        clean = clean[~suspects[clean] & (seen[clean] <= in_clean[clean])]
        if landmark_map is None:
            common = positive[np.argsort(-in_toxic[positive], kind="stable")][: LANDMARKS // 2]
            landmarks = np.unique(np.r_[common, random.choice(clean, LANDMARKS - len(common))].astype(np.int64))
            spread = np.zeros((1 << 15, len(landmarks)))
            own, norm = spell(landmarks), np.full(len(landmarks), 1e-9)
            for w, code, weight in _subsequences(*own):
                np.add.at(spread, (code, w), weight)
                norm += np.bincount(w, minlength=len(landmarks)) * weight**2
            spread /= np.sqrt(norm)
            values, vectors = np.linalg.eigh(_project(own, len(landmarks), spread))
            kept = values > 1e-6 * values.max()
            landmark_map = spread @ (vectors[:, kept] / np.sqrt(values[kept]))
            del spread
            return_memory()
        insults = [data[start[w] : end[w]].tobytes() for w in positive]
        insults += [_disguised(w, random) for w in insults for _ in range(2)]
        target = np.r_[np.ones(len(insults)), -np.ones(len(clean))]
        share = np.r_[np.full(len(insults), len(clean) / max(len(insults), 1)), np.ones(len(clean))]
        features = np.concatenate(
            [
                _project(_word_letters(insults), len(insults), landmark_map),
                _project(spell(clean), len(clean), landmark_map),
            ]
        )
        model = InsultModel(landmark_map @ _support_vectors(features, target, share))
        blocks = np.split(np.arange(len(first)), range(WORDS_AT_ONCE, len(first), WORDS_AT_ONCE))
        margins = np.concatenate([_project(spell(own), len(own), model.weights) for own in blocks])
    best = np.maximum.reduceat(margins[pairs[1]], bounds)
    own = labels[np.unique(pairs[0])]
    # The margin with the fewest errors on both classes alike.
    cuts = np.quantile(best, np.linspace(0, 1, 400))
    errors = [((best < c) & (own == 1)).sum() / own.sum() + ((best >= c) & (own == 0)).sum() / (own == 0).sum() for c in cuts]
    good = np.flatnonzero(np.array(errors) == min(errors))
    below = best[best < cuts[good[0]]].max(initial=cuts[good[0]] - 0.01)
    middle = (below + cuts[good[0]]) / 2 if len(good) == 1 else (cuts[good[0]] + cuts[good[-1]]) / 2
    model.threshold = float(middle)
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        texts += batch.column(0).to_pylist()
        toxic += batch.column(1).to_pylist()
    model = fit_insults(texts, toxic)
    yield pa.RecordBatch.from_arrays(
        [pa.array([model.weights], pa.list_(pa.float64())), pa.array([model.threshold])], names=["weights", "threshold"]
    )


def train(documents: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> InsultModel:
    """Fit on a bounded sample of labelled documents, without those held out.

    One task fits the model, so the driver receives its weights and no texts.  Rows without
    an id or a ``toxic`` label take no part.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    sample = [known.where(F.col("toxic") == v).orderBy(order).limit(texts_per_class) for v in (1, 0)]
    sample = sample[0].union(sample[1]).dropDuplicates(["doc_id"])
    chosen = documents.select("doc_id", "text").join(sample, "doc_id").repartition(1).sortWithinPartitions(order)
    fitted = chosen.select("text", F.col("toxic").cast("int")).mapInArrow(
        returns_memory(_fit), "weights array<double>, threshold double"
    )
    model = fitted.first()
    return InsultModel(np.array(model.weights), model.threshold) if model else fit_insults([], [])


def with_toxicity(documents: DataFrame, model: InsultModel, column: str = "score") -> DataFrame:
    """The rows with a toxicity score from 0 to 1; NULL and empty texts score lowest."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = pa.array(model.score(texts))
        return_memory()
        return scores

    return documents.withColumn(column, score("text"))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of a data folder."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, train(documents, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
