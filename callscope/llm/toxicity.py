"""Score texts for toxicity with a small convolutional network.

Every word has an embedding: the sum of hashed vectors for the word and its beginnings, so that unseen forms of a known
word count too. Filters over one, two and three words run along the text, each keeps its highest value, and a linear
layer makes these a score. The network is trained in numpy, on a bounded sample; training and calibration texts
are split, and the latter set a threshold for each language. The language is guessed from common words of the text.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.word_hashes import byte_values, mix, span_hashes, text_slices, word_spans

BUCKETS, SIZE = 1 << 17, 8
WIDTHS, FILTERS = (1, 2, 3), 8
#: Steps of the output layer against those of the others. All texts need the same one: steps that shrink for texts with
#: strong words would leave the clean texts to push the output down.
OUTPUT_STEP = 0.01
#: Bytes of a word's beginnings that have vectors of their own.
BEGINNINGS = (4, 5, 6)
COMMON_WORDS = {
    "en": "the of and to in is that it with for by on are was this",
    "de": "der die und das ist ein eine nicht mit von zu den dem im auf",
    "fr": "le la les et des un une est que pour dans du au sur pas",
    "es": "el los las y que un una por con para del se su como lo",
}
#: Letters and digits, and all bytes of letters outside ASCII, make words.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _lookup(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    first, last = word_spans(data, np.array([0, len(data)]), _BETWEEN)
    return np.sort(span_hashes(byte_values(data), first, last + 1))


_LANGUAGES = [_lookup(words) for words in COMMON_WORDS.values()]


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the texts of a slice: a row of vector numbers for each word, each text's first row, and its language.

    Number 0 stands for nothing. Each text is followed by empty rows, so that the widest filter fits.
    """
    first, last = word_spans(data, offsets, _BETWEEN)
    values = byte_values(data)
    hashes = span_hashes(values, first, last + 1)
    numbers = np.zeros((len(first), 1 + len(BEGINNINGS)), np.int32)
    numbers[:, 0] = 1 + hashes % np.uint64(BUCKETS - 1)
    for i, n in enumerate(BEGINNINGS, 1):
        longer = last + 1 - first > n
        start = span_hashes(values, first[longer], first[longer] + n)
        numbers[longer, i] = 1 + mix(start + np.uint64(n)) % np.uint64(BUCKETS - 1)
    bounds = np.searchsorted(first, offsets)
    pad = max(WIDTHS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rows = np.zeros((len(first) + pad * (len(bounds) - 1), numbers.shape[1]), np.int32)
    rows[np.arange(len(first)) + pad * text] = numbers
    counts = np.zeros((len(_LANGUAGES), len(bounds) - 1), np.int64)
    for k, known in enumerate(_LANGUAGES):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        counts[k] = np.bincount(text[known[at] == hashes], minlength=len(bounds) - 1)
    return rows, bounds + pad * np.arange(len(bounds)), counts.argmax(0)


@dataclass
class ToxicityModel:
    """The trained network; ``thresholds`` has the decision point for each language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray

    def highest(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text, the highest value of every filter; ``words`` are embedded rows."""
        pooled = []
        for filter_, width in zip(self.filters, WIDTHS):
            value = filter_[0].T @ words.T
            for k in range(1, width):
                value[:, :-k] += filter_[k].T @ words[k:].T
            for k in (1, 2):  # windows that would reach into the next text
                value[:, bounds[1:] - k] = value[:, bounds[:-1]]
            pooled.append(np.maximum.reduceat(value, bounds[:-1], axis=1).T)
        return np.maximum(np.concatenate(pooled, 1) + self.biases, 0)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        words = self.vectors[rows[:, 0]]
        for i in range(1, rows.shape[1]):
            words += self.vectors[rows[:, i]]
        return words

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.highest(self.embed(rows), bounds) @ self.output + self.offset

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; 0.5 is the threshold of the text's language."""
        out = np.empty(len(texts))
        for begin, end, data, offsets in text_slices(texts):
            rows, bounds, language = _features(data, offsets)
            out[begin:end] = 1 / (1 + np.exp(self.thresholds[language] - self.logits(rows, bounds)))
        return out


def _evidence(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log odds of each vector number to occur in a toxic text, less their uncertainty."""
    seen = np.ones((2, BUCKETS)) * 0.5
    for own, label in zip(rows, toxic):
        seen[int(label), np.unique(own)] += 1
    share = seen / (np.bincount(toxic, minlength=2)[:, None] + 1)
    odds = np.log(share[1] / share[0])
    odds = np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt((1 / seen).sum(0)) / 2, 0)
    odds[0] = 0
    return odds


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The point with the best F1 score, in the middle of its gap."""
    order = np.argsort(-logits, kind="stable")
    logits, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    f1[:-1][logits[:-1] == logits[1:]] = 0
    best = int(f1.argmax())
    return float(logits[best] + logits[min(best + 1, len(logits) - 1)]) / 2


def train(texts: pa.Array, toxic: np.ndarray, calibrates: np.ndarray, epochs: int = 3, seed: int = 0) -> ToxicityModel:
    """Fit a model to labelled texts; those in ``calibrates`` only choose among its states and set the thresholds.

    The state with the least loss on ``calibrates`` is kept. Without texts of both labels there is nothing to learn, and every text scores below 0.5.
    """
    rng = np.random.default_rng(seed)
    rows: list[np.ndarray] = []
    languages: list[np.ndarray] = []
    for _, _, data, offsets in text_slices(texts):
        numbers, bounds, language = _features(data, offsets)
        rows += [numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        languages.append(language)
    width = len(WIDTHS) * FILTERS
    model = ToxicityModel(
        np.zeros((BUCKETS, SIZE), np.float32),
        [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(width, np.float32), np.full(width, 0.05, np.float32), -2.0, np.ones(len(_LANGUAGES)),
    )
    fitted = np.flatnonzero(~calibrates)
    if len(set(toxic[fitted].tolist())) < 2:
        return model
    model.vectors[:, 0] = _evidence([rows[i] for i in fitted], toxic[fitted])
    known = np.zeros(BUCKETS, bool)
    for i in fitted:
        known[rows[i]] = True
    model.vectors[known, 1:] = rng.normal(0, 0.05, (known.sum(), SIZE - 1))
    model.vectors[0] = 0
    for filter_ in model.filters:
        filter_[:, 0] = np.abs(filter_[:, 0]) + 0.2
    weight = np.where(toxic == 1, 0.5 / max(toxic[fitted].mean(), 1e-9), 0.5 / max(1 - toxic[fitted].mean(), 1e-9))
    held = np.flatnonzero(calibrates)
    if toxic[held].sum() < 5:
        held = np.arange(len(toxic))

    def held_logits(model: ToxicityModel) -> np.ndarray:
        return np.array([model.logits(rows[i], np.array([0, len(rows[i])]))[0] for i in held])

    def loss(model: ToxicityModel) -> float:
        signed = np.where(toxic[held] == 1, 1, -1) * held_logits(model)
        return float((weight[held] * np.logaddexp(0, -signed)).mean())

    best, least = copy.deepcopy(model), loss(model)
    for epoch in range(epochs):
        rate = 0.01 / (1 + epoch)
        for i in rng.permutation(fitted):
            # The gradient reaches only the places with the highest values, a few words for each filter.
            words, own = model.embed(rows[i]), rows[i]
            places, tops = [], []
            for filter_, w in zip(model.filters, WIDTHS):
                value = words[: len(words) - w + 1] @ filter_[0]
                for k in range(1, w):
                    value += words[k : len(words) - w + 1 + k] @ filter_[k]
                places.append(value.argmax(0))
                tops.append(value.max(0))
            pooled = np.concatenate(tops) + model.biases
            active = np.maximum(pooled, 0)
            wrong = weight[i] * (1 / (1 + np.exp(-(active @ model.output + model.offset))) - toxic[i])
            back = np.where(pooled > 0, wrong * model.output, 0).astype(np.float32)
            model.output -= (OUTPUT_STEP * rate * wrong * active).astype(np.float32)
            model.offset -= rate * wrong
            model.biases -= rate * back
            for n, (filter_, w) in enumerate(zip(model.filters, WIDTHS)):
                own_back = back[n * FILTERS : (n + 1) * FILTERS]
                for k in range(w):
                    at = places[n] + k
                    change = own_back[:, None] * filter_[k].T
                    filter_[k] -= rate * (own_back[:, None] * words[at]).T / 10
                    for column in own[at].T:
                        np.subtract.at(model.vectors, column, rate * change)
            model.vectors[0] = 0
        if (now := loss(model)) < least:
            best, least = copy.deepcopy(model), now
    model = best
    logits, labels, language = held_logits(model), toxic[held], np.concatenate(languages)[held]
    model.thresholds[:] = _threshold(logits, labels)
    for k in range(len(_LANGUAGES)):
        own = language == k
        if 20 <= labels[own].sum() < own.sum():
            model.thresholds[k] = _threshold(logits[own], labels[own])
    return model


def train_from_tables(
    docs: DataFrame, labels: DataFrame, usable: Column, calibrates: Column, sample: int = 4_000,
    key: str = "doc_id", text: str = "text", label: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of each label, chosen by a hash of the key.

    ``usable`` and ``calibrates`` are conditions on the key. Null labels and keys are left out. The network is trained
    in a task, so that the driver holds neither the texts nor what training makes of them.
    """
    labelled = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & usable).select(
        F.col(key), F.col(label).cast("int").alias("_label"), calibrates.alias("_calibrates")
    )
    order = [F.xxhash64(key, F.lit(7)), F.col(key)]
    chosen = labelled.where("_label = 0").orderBy(*order).limit(sample).unionByName(
        labelled.where("_label = 1").orderBy(*order).limit(sample)
    )
    rows = docs.select(key, text).join(F.broadcast(chosen), key).repartition(1).sortWithinPartitions(*order, text)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            texts, toxic, held = pa.Table.from_batches(found).combine_chunks().columns
            model = train(texts.combine_chunks(), toxic.to_numpy().astype(np.int64), held.to_numpy())
            yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    trained = rows.select(text, "_label", "_calibrates").mapInArrow(fit, "model binary").collect()
    if not trained:
        return train(pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, bool))
    return pickle.loads(trained[0].model)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add a score between 0 and 1 to every row, from its whole text alone; a column of that name is replaced.

    A null text counts as empty, and an empty text scores like one without any known word. Repeated rows stay.
    """
    kept = [c for c in docs.columns if c != name]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(kept.index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*kept, name])

    schema = docs.select(*kept, F.lit(0.0).cast("double").alias(name)).schema
    return docs.select(*kept).mapInArrow(run, schema)
