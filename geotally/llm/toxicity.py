"""Score texts for toxicity by the character n-grams of their words.

Every word is a bag of hashed character n-grams. The vectors of the n-grams
are averaged to a word's vector, those of the words to the text's, and a
linear softmax reads the label off it. Vectors and softmax are trained
together, so a misspelt word that was never seen still shares most n-gram
vectors with the words it resembles.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.frames import free_worker, with_columns
from geotally.llm.hashing import BASE, mix

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17
#: Mean vectors of long texts are small; the softmax reads them this much larger.
SHARPNESS = 100.0
#: Distinct words whose weight a task keeps; then it starts anew.
KEPT_WORDS = 200_000
#: Texts that are scored at once.
TEXTS_AT_ONCE = 100
#: Counts of words in texts that a training step handles at once.
BLOCK = 1 << 16
#: Words whose n-grams are handled at once in training.
WORDS_AT_ONCE = 1 << 13


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams, and the number of the word of each.

    Words are taken with a mark at either end. A word too short for any n-gram
    is one n-gram.
    """
    marked = [f"<{w}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = mix(letters.astype(np.uint64) + np.uint64(1))
    lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    left = ends[word] - np.arange(len(letters))  # letters from here to the word's end
    buckets, owners = [], []
    hashes = np.zeros(len(letters), dtype=np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        hashes = hashes[: max(len(letters) - size + 1, 0)] * np.uint64(BASE) + codes[size - 1 :]
        if size in GRAM_SIZES:
            whole = left[: len(hashes)] >= size
            buckets.append((mix(hashes[whole]) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(word[: len(hashes)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


@dataclass
class ToxicityModel:
    """What scoring needs of the trained network: the softmax applied to each n-gram's vector."""

    weights: np.ndarray
    bias: float

    def word_weights(self, words: list[str]) -> np.ndarray:
        buckets, owners = grams(words)
        sums = np.bincount(owners, self.weights[buckets], minlength=len(words))
        return sums / np.maximum(np.bincount(owners, minlength=len(words)), 1)

    def scores(self, texts: Iterable[str | None], known: dict[str, float]) -> np.ndarray:
        """Probability of the toxic label; ``known`` keeps the weights of words met."""
        split = [words_of(t) for t in texts]
        if len(known) > KEPT_WORDS:
            known.clear()
        new = list(set().union(*split) - known.keys())
        if new:
            known.update(zip(new, self.word_weights(new).tolist(), strict=True))
        means = np.array([sum(map(known.__getitem__, ws)) / len(ws) if ws else 0.0 for ws in split])
        return 1 / (1 + np.exp(-np.clip(means + self.bias, -500, 500)))


def train(texts: Iterable[str | None], labels: Iterable[int], **options) -> ToxicityModel:
    """Fit a model to texts and their labels, 1 for toxic; see ``train_examples``."""
    return train_examples(zip(texts, labels, strict=True), **options)


def train_examples(examples: Iterable[tuple[str | None, int]], size: int = 4, steps: int = 80, rate: float = 0.1, min_texts: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors of ``size`` and the softmax over them with Adam on all texts at once.

    Words in fewer than ``min_texts`` texts teach nothing that generalises;
    they count in a text's length only. With no texts the score is always one
    half; with one label it leans to it. A text is only held until its words
    are counted, and every step goes over the counts in blocks, so working
    memory doesn't grow with the number of texts.
    """
    number: dict[str, int] = {}
    found, counts, distinct, lengths, labels = array("i"), array("i"), array("i"), array("q"), array("d")
    for text, label in examples:
        bag = Counter(words_of(text))
        found.extend([number.setdefault(w, len(number)) for w in bag])
        counts.extend(bag.values())
        distinct.append(len(bag))
        lengths.append(bag.total())
        labels.append(label)
    if not number:
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    n, target = len(labels), np.array(labels)
    ends = np.cumsum(distinct)
    word_of, times = np.frombuffer(found, np.int32), np.frombuffer(counts, np.int32)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(word_of), BLOCK), side="left"))
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), n], strict=True))  # texts of each block
    texts_with = np.zeros(len(number), np.int64)
    for first, end in spans:
        texts_with += np.bincount(word_of[ends[first] - distinct[first] : ends[end - 1]], minlength=len(number))
    common = texts_with >= min(min_texts, n)
    words = [w for w, keep in zip(number, common, strict=True) if keep]
    place = (np.cumsum(common) - 1).astype(np.int32)
    blocks = []
    for first, end in spans:
        part = slice(ends[first] - distinct[first], ends[end - 1])
        text = np.repeat(np.arange(end - first, dtype=np.int32), distinct[first:end])
        keep = common[word_of[part]]
        share = times[part] / np.array(lengths[first:end])[text]
        blocks.append((slice(first, end), text[keep], place[word_of[part][keep]], share[keep]))
    del number, word_of, times, found, counts, texts_with, common, place  # a large part of the memory that training takes
    pieces = []
    for first in range(0, len(words), WORDS_AT_ONCE):
        some = words[first : first + WORDS_AT_ONCE]
        buckets, owners = grams(some)
        per_word = 1 / np.maximum(np.bincount(owners, minlength=len(some)), 1)
        pieces.append((slice(first, first + len(some)), buckets.astype(np.int32), owners.astype(np.int32), per_word))

    def down(vectors):  # n-grams to texts
        out, word = np.empty((n, vectors.shape[1])), np.empty(len(words))
        for k in range(vectors.shape[1]):
            values = vectors[:, k].copy()
            for some, buckets, owners, per_word in pieces:
                word[some] = np.bincount(owners, values[buckets], minlength=len(per_word)) * per_word
            for rows, text, word_of, share in blocks:
                out[rows, k] = np.bincount(text, word[word_of] * share, minlength=rows.stop - rows.start)
        return out * SHARPNESS

    def up(error):  # the same averages, transposed: an error per text to one per n-gram
        word, out = np.zeros(len(words)), np.zeros(BUCKETS)
        for rows, text, word_of, share in blocks:
            np.add.at(word, word_of.astype(np.intp), error[rows][text] * share)
        for some, buckets, owners, per_word in pieces:
            np.add.at(out, buckets.astype(np.intp), (word[some] * per_word)[owners])
        return out * SHARPNESS

    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.01, (BUCKETS, size)), rng.normal(0, 1, (size, 2)), np.zeros(2)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        vectors, softmax, bias = values
        means = down(vectors)
        logits = means @ softmax + bias
        logits -= logits.max(axis=1, keepdims=True)
        chances = np.exp(logits)
        chances /= chances.sum(axis=1, keepdims=True)
        error = chances - np.stack([1 - target, target], axis=1)
        error /= n
        # Two labels: the errors are opposite, so one pass up serves both columns.
        slopes = [np.outer(up(error[:, 1]), softmax[:, 1] - softmax[:, 0]), means.T @ error, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            values[k] = values[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    vectors, softmax, bias = values
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])) * SHARPNESS, float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids (by checksum) whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 10_000) -> ToxicityModel:
    """Train on at most ``max_texts`` labelled texts outside the held-out fifth.

    The texts are picked by a hash of their id, so any order of the rows gives
    the same ones. Only this bounded sample comes to the driver, a partition at
    a time. Rows without a
    label or an id are left out, as are all but one of the rows of an id.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
    rows = texts.orderBy("doc_id").select("text", "toxic").toLocalIterator()
    return train_examples(rows)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, read off its whole text.

    Null and empty texts get the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        free_worker()
        known: dict[str, float] = {}
        for (texts,) in batches:
            parts = [shared.value.scores(texts[i : i + TEXTS_AT_ONCE].to_pylist(), known) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield [pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())]

    return with_columns(docs, [text], [T.StructField("score", T.DoubleType())], run)
