"""Toxicity scores from a sparse logistic regression over hashed word groups.

A text's features are its words, word pairs and pairs that skip a word, hashed
into a fixed number of slots; each counts once per text. FTRL-proximal learning
gives every slot a learning rate of its own and its L1 penalty leaves most
weights at zero, so the model is a short list that every task can hold.

Odd input: a null or empty text has no features and gets the score of the
model's bias. Rows with the same text get the same score. Rows whose label is
null, or whose id is null, are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.llm.hashing import NON_ALPHANUMERIC, distinct, hash_words, mix, word_groups

#: log2 of the number of feature slots.
SLOT_BITS = 20
#: Words, neighbouring pairs, and pairs that skip a word.
GROUPS = ((), (1,), (2,))
#: A word's first so many bytes also count as a feature, which joins inflected and compound forms.
STEM_BYTES = 5
#: Slots that fewer training texts have are not learnt.
LEAST_TEXTS = 3
#: At most so many labelled texts are learnt from, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the bias, and the weights of the slots that have one."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray


def text_slots(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Feature slots of the texts, run by run.

    Gives the place of the run's first text, the number of its texts, the slots
    and the text of each; repeats are not removed.
    """
    whole = hash_words(texts, NON_ALPHANUMERIC)
    stems = hash_words(texts, NON_ALPHANUMERIC, STEM_BYTES)
    for (at, words), (_, heads) in zip(whole, stems):
        parts = [word_groups(words, gaps) for gaps in GROUPS]
        parts.append((mix(heads.hashes + np.uint64(1)), heads.texts()))
        yield (at, len(words.offsets) - 1,
               np.concatenate([h >> np.uint64(64 - SLOT_BITS) for h, _ in parts]).astype(np.int64),
               np.concatenate([t for _, t in parts]))


def distinct_slots(texts: pa.Array) -> list[np.ndarray]:
    """Each text's feature slots, once each."""
    found = []
    for _, n, slots, text in text_slots(texts):
        once = distinct((text << SLOT_BITS) | slots)
        found += np.split(once & ((1 << SLOT_BITS) - 1), np.searchsorted(once >> SLOT_BITS, np.arange(1, n)))
    return found


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray, *, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 5.0, l2: float = 0.01, passes: int = 4, batch: int = 32, seed: int = 7) -> ToxicityModel:
    """FTRL-proximal logistic regression; ``texts`` holds each text's distinct slots."""
    size = 1 << SLOT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last slot is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size, 0.0, l1)
        shrunk = np.sign(z[at]) * penalty - z[at]
        return np.where(np.abs(z[at]) <= penalty, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    having = np.zeros(size, np.int32)
    for slots in texts:  # one by one, as all slots at once would take several times the memory of the texts
        having[slots] += 1
    texts = [t[having[t] >= LEAST_TEXTS] for t in texts]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for chosen in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
            slots = [np.append(texts[i], size) for i in chosen]
            row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
            used = np.concatenate(slots)
            at = distinct(used)
            place = np.searchsorted(at, used)
            w = weights(at)
            margin = np.bincount(row, w[place], len(slots))
            error = 1 / (1 + np.exp(-np.clip(margin, -35, 35))) - labels[chosen]
            g = np.bincount(place, error[row], len(at))
            squares = np.bincount(place, error[row] ** 2, len(at))
            z[at] += g - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w[:size])
    return ToxicityModel(float(w[size]), kept, w[kept])


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of the toxic label for each text."""
    table = np.zeros(1 << SLOT_BITS, np.float32)
    table[model.slots] = model.weights
    margins = np.full(len(texts), model.bias)
    for at, n, slots, text in text_slots(texts):
        hit = np.flatnonzero(table[slots])
        once = distinct((text[hit] << SLOT_BITS) | slots[hit])
        margins[at:at + n] += np.bincount(once >> SLOT_BITS, table[once & ((1 << SLOT_BITS) - 1)], n)
    return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Column with the toxicity, 0 to 1, of a text column."""
    return F.arrow_udf(lambda texts: pa.array(score_texts(texts, model)), "double")(text)


def learn_toxicity(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``documents`` (doc_id, text).

    At most ``training_texts`` labelled rows are used, those with the smallest
    hash of their id. Their features are found in parallel; one task then
    learns from the slots. Without any usable label the score is 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32).tobytes() for x in distinct_slots(batch.column("text"))]
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(found, pa.binary())], ["toxic", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, texts = [], []
        for batch in batches:
            labels += batch.column("toxic").to_pylist()
            texts += [np.frombuffer(x, np.int32) for x in batch.column("slots").to_pylist()]
        if texts:
            model = fit_ftrl(texts, np.array(labels, float))
            yield pa.record_batch([pa.array([model.bias]), pa.array([model.slots.tolist()], pa.list_(pa.int64())),
                                   pa.array([model.weights.tolist()], pa.list_(pa.float64()))], ["bias", "slots", "weights"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .mapInArrow(slots, "toxic int, slots binary").repartition(1)
            .mapInArrow(fit, "bias double, slots array<bigint>, weights array<double>").collect())
    if not rows:
        return ToxicityModel(0.0, np.zeros(0, np.int64), np.zeros(0))
    return ToxicityModel(rows[0].bias, np.array(rows[0].slots, np.int64), np.array(rows[0].weights))
