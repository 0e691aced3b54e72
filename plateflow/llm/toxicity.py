"""Toxicity scores from a small convolutional text classifier.

A word and its first letters are hashed to buckets with an embedding each, so
inflected and compound forms of a word resemble each other. Filters of several
widths slide over the words' embeddings, the strongest answer of each filter in the text is
kept, and a logistic layer turns those into a score. The network is trained in
numpy on a bounded sample of labelled texts; scoring covers every word of every
text. Thresholds for a yes-or-no decision are calibrated by language on all
labelled texts that the training did not see.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.components import keep_lineage_short
from plateflow.llm.words import Words

#: A word's buckets are 16 bits each of one 64-bit number.
BUCKETS = 1 << 16
#: Bytes of a word that its buckets stand for.
STEMS = (None, 6, 4, 3)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSION = 8
#: Most labelled texts of each class that are used to fit the classifier.
SAMPLE = 5000
#: Steps in a unit of a score's log-odds, by which labelled texts are counted to set thresholds.
STEPS = 100
#: Most words that are scored in one go.
CHUNK_WORDS = 200_000

#: ASCII letters in lower case; every other ASCII character but digits separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def word_buckets(text: bytes | None) -> np.ndarray:
    """A number for each word of a text, which holds its buckets; 0 is the gap between texts."""
    words = Words((text or b"").translate(_FOLD))
    packed = np.zeros(len(words), np.uint64)
    for k, n in enumerate(STEMS):
        packed |= (words.hashes(n) % np.uint64(BUCKETS - 1) + np.uint64(1)) << np.uint64(16 * k)
    return packed


def _split(words: np.ndarray) -> list[np.ndarray]:
    return [((words >> np.uint64(16 * k)) & np.uint64(BUCKETS - 1)).astype(np.int64) + k * BUCKETS for k in range(len(STEMS))]


@dataclass
class Classifier:
    """Parameters of the network and the thresholds by language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    intercept: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Strongest answers (texts x filters), where they were, and all words in a row."""
        gap = np.zeros(max(WIDTHS), np.uint64)
        words = np.concatenate([x for t in texts for x in (t, gap)])
        starts = np.cumsum([0, *(len(t) + len(gap) for t in texts[:-1])])
        vectors = sum(self.embedding[x] for x in _split(words))
        values, places = [], []
        for width, kernel, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            n = len(words) - width + 1
            answers = np.full((len(words), FILTERS), -np.inf, np.float32)
            answers[:n] = sum(vectors[k : n + k] @ kernel[k] for k in range(width)) + bias
            best = np.maximum.reduceat(answers, starts)
            values.append(best)
            places.append((answers, best))
        return np.concatenate(values, axis=1), places, words

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scores from 0 to 1 in the order of the texts, long ones in overlapping pieces."""
        pieces, owner = [], []
        step = CHUNK_WORDS // 2
        for i, text in enumerate(texts):
            for start in range(0, max(1, len(text)), step):
                pieces.append(text[start : start + step + max(WIDTHS) - 1])
                owner.append(i)
        best = np.full((len(texts), len(self.weights)), -np.inf, np.float32)
        start, size = 0, 0
        for stop in range(1, len(pieces) + 1):
            size += len(pieces[stop - 1]) + max(WIDTHS)
            if size >= CHUNK_WORDS or stop == len(pieces):
                np.maximum.at(best, owner[start:stop], self.pooled(pieces[start:stop])[0])
                start, size = stop, 0
        return 1 / (1 + np.exp(-(np.maximum(best, 0) @ self.weights + self.intercept).astype(float).clip(-500, 500)))


def _start_embedding(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Random vectors whose first value says how much more often a bucket is in toxic texts.

    It is the logarithm of the ratio less twice its standard error, or 0
    where that leaves nothing.
    """
    seen = np.full((2, len(STEMS) * BUCKETS), 0.5)
    for text, label in zip(texts, labels, strict=True):
        seen[int(label), np.concatenate(_split(np.unique(text)))] += 1
    ratio = np.log(seen[1] / (labels == 1).sum()) - np.log(seen[0] / (labels == 0).sum())
    sure = np.maximum(np.abs(ratio) - 2 * np.sqrt(1 / seen[0] + 1 / seen[1]), 0)
    vectors = rng.normal(0, 0.02, (len(STEMS) * BUCKETS, DIMENSION)).astype(np.float32)
    vectors[:, 0] = np.sign(ratio) * sure
    vectors[::BUCKETS] = 0
    return vectors


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.05, seed: int = 7) -> Classifier:
    """Trains by Adagrad on the log loss, both classes weighing the same.

    Only the place where a filter answers strongest has a gradient, so a step
    touches few embeddings. With labels of one class, or none, the score is
    that class's share.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float64)
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        flat = [np.zeros((w, DIMENSION, FILTERS), np.float32) for w in WIDTHS]
        odds = np.log((share + 1e-6) / (1 - share + 1e-6))
        return Classifier(np.zeros((len(STEMS) * BUCKETS, DIMENSION), np.float32), flat, [np.zeros(FILTERS, np.float32)] * len(WIDTHS), np.zeros(FILTERS * len(WIDTHS), np.float32), odds)
    filters = [rng.normal(0, 0.1, (w, DIMENSION, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0, :] += 0.5 / len(kernel)
    model = Classifier(
        _start_embedding(texts, labels, rng), filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        rng.uniform(0.05, 0.15, FILTERS * len(WIDTHS)).astype(np.float32), -2.0,
    )
    parameters = [model.embedding, *model.filters, *model.biases, model.weights]
    squares = [np.full(p.shape, 1e-2, np.float32) for p in parameters]
    intercept_square = 1e-2
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    def step(k: int, gradient: np.ndarray, at: object = slice(None)) -> None:
        squares[k][at] += gradient**2
        parameters[k][at] -= rate * gradient / np.sqrt(squares[k][at])

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            best, places, words = model.pooled([texts[i] for i in rows])
            starts = np.cumsum([0, *(len(texts[i]) + max(WIDTHS) for i in rows[:-1])])
            ends = np.append(starts[1:], len(words))
            active = np.maximum(best, 0)
            score = 1 / (1 + np.exp(-(active @ model.weights + model.intercept).clip(-60, 60)))
            error = ((score - labels[rows]) * balance[rows] / len(rows)).astype(np.float32)
            back = (error[:, None] * model.weights) * (best > 0)
            step(len(parameters) - 1, active.T @ error)
            gradient = float(error.sum())
            intercept_square += gradient**2
            model.intercept -= rate * gradient / np.sqrt(intercept_square)
            touched, moves = [], []
            for w, (width, (answers, top)) in enumerate(zip(WIDTHS, places, strict=True)):
                part = back[:, w * FILTERS : (w + 1) * FILTERS]
                where = np.stack([s + answers[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)])
                kernel = np.zeros_like(model.filters[w])
                for k in range(width):
                    buckets = _split(words[where + k])
                    vectors = sum(model.embedding[x] for x in buckets)
                    kernel[k] = np.einsum("tf,tfd->df", part, vectors)
                    touched += [x.ravel() for x in buckets]
                    moves += [(part[:, :, None] * model.filters[w][k].T[None]).reshape(-1, DIMENSION)] * len(STEMS)
                step(1 + w, kernel)
                step(1 + len(WIDTHS) + w, part.sum(axis=0))
            buckets, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            moved = np.zeros((len(buckets), DIMENSION), np.float32)
            np.add.at(moved, inverse, np.concatenate(moves))
            moved[buckets % BUCKETS == 0] = 0
            step(0, moved, buckets)
    return model


def calibrate(
    scores: np.ndarray, labels: np.ndarray, languages: list[str | None],
    counts: np.ndarray | None = None, weights: np.ndarray | None = None, least: int = 20,
) -> dict[str | None, float]:
    """The threshold with the best F1 by language; under None, that over all.

    An entry stands for `counts` texts of one score, label and language, which
    weigh `weights` each; without them for one text that weighs 1. The middle
    between the two scores next to the cut is taken. A language with fewer than
    `least` texts of a class has no threshold of its own.
    """
    labels, names = np.asarray(labels, float), np.array([str(x) for x in languages])
    counts = np.ones(len(labels)) if counts is None else counts
    mass = counts if weights is None else counts * weights

    def best(chosen: np.ndarray) -> float:
        order = np.argsort(-scores[chosen], kind="stable")
        ranked, rejected = scores[chosen][order], np.cumsum(mass[chosen][order])
        hits = np.cumsum((mass * labels)[chosen][order])
        f1 = 2 * hits / (rejected + hits[-1])
        f1[:-1][ranked[:-1] == ranked[1:]] = -1
        k = int(f1.argmax())
        return float((ranked[k] + (ranked[k + 1] if k + 1 < len(ranked) else 0)) / 2)

    if not len(labels) or len(set(labels.tolist())) < 2:
        return {None: 0.5}
    out: dict[str | None, float] = {None: best(np.ones(len(labels), bool))}
    for language in {x for x in languages if x is not None}:
        chosen = names == language
        if min((counts * labels)[chosen].sum(), (counts * (1 - labels))[chosen].sum()) >= least:
            out[language] = best(chosen)
    return out


def _one_label(labels: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, toxic) of each labelled id; one with both labels is toxic."""
    return labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & learn_from).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def sample_labels(labels: DataFrame, learn_from: Column, most: int = SAMPLE) -> DataFrame:
    """At most `most` labelled doc_ids of each class to fit on, picked by a hash of the id.

    Rows with a null id or label are left out; an id with both labels is toxic.
    A fifth of the ids is never picked, so that some are left to calibrate on.
    """
    one = _one_label(labels, learn_from).filter(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(2)), F.lit(5)) != 0)
    by_hash = [F.xxhash64(F.col("doc_id"), F.lit(1)), F.col("doc_id")]
    toxic, clean = (one.filter(F.col("toxic") == x).orderBy(*by_hash).limit(most) for x in (1, 0))
    return toxic.unionByName(clean)


def _to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([word_buckets(x.as_py()).tobytes() for x in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], packed], ["doc_id", "toxic", "words"])


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classifier of all rows, which are sorted so that reruns agree."""
    rows = sorted(((r["doc_id"], r["words"], r["toxic"]) for batch in batches for r in batch.to_pylist()))
    model = fit([np.frombuffer(words, np.uint64) for _, words, _ in rows], np.array([toxic for *_, toxic in rows], float))
    yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = SAMPLE) -> Classifier:
    """Fits a classifier on a bounded sample of `labels`; its thresholds are not set yet.

    `docs` has doc_id, text and lang, `labels` doc_id and toxic. `learn_from`
    is a condition on doc_id. The sample has at most 2 * most small rows, so it
    is sent to every task. One task then gathers its texts and fits; only the
    classifier goes to the driver.
    """
    chosen = F.broadcast(sample_labels(labels, learn_from, most))
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(_to_buckets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, words binary")
    )
    fitted = rows.repartition(1).mapInArrow(_fit_rows, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], np.empty(0))


def find_thresholds(scored: DataFrame, labels: DataFrame, learn_from: Column, most: int = SAMPLE) -> dict[str | None, float]:
    """Thresholds by language from all of `labels` that `train` did not fit on.

    `scored` has doc_id, lang and score; the other arguments are those of
    `train`. Fitting takes a larger share of the rarer class, so the texts that
    are left weigh as much as all labelled ones of their language and class.
    Only counts by language, class and step of the score leave the tasks.
    """
    fitted = F.broadcast(sample_labels(labels, learn_from, most).select("doc_id", F.lit(True).alias("fitted")))
    inside = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
    step = F.round(F.ln(inside / (1 - inside)) * STEPS).cast("int")
    counted = (
        scored.select("doc_id", F.col("lang").cast("string").alias("lang"), step.alias("step"))
        .join(_one_label(labels, learn_from), "doc_id").join(fitted, "doc_id", "left")
        .groupBy("lang", "toxic", "step").agg(F.count("*").alias("all"), F.count_if(F.col("fitted").isNull()).alias("left"))
        .collect()
    )
    every, left = Counter(), Counter()
    for r in counted:
        every[r.lang, r.toxic] += r["all"]
        left[r.lang, r.toxic] += r.left
    rows = [r for r in counted if r.left]
    return calibrate(
        1 / (1 + np.exp(-np.array([r.step for r in rows], float) / STEPS)), np.array([r.toxic for r in rows]), [r.lang for r in rows],
        np.array([r.left for r in rows], float), np.array([every[r.lang, r.toxic] / left[r.lang, r.toxic] for r in rows]),
    )


def judge(docs: DataFrame, labels: DataFrame, learn_from: Column, keep: list[Column]) -> DataFrame:
    """row (the columns `keep` of `docs` as a struct), score and toxic, the decision by the threshold of the text's language.

    Thresholds need the scores of all labelled texts, so scores are stored and
    each text is scored once.
    """
    model = train(docs, labels, learn_from)
    scored = keep_lineage_short(docs.select(F.struct(*keep).alias("row"), "doc_id", "lang", toxicity_score(model)(F.col("text")).alias("score")))
    model.thresholds = find_thresholds(scored, labels, learn_from)
    return scored.select("row", "score", is_toxic(model, F.col("score"), F.col("lang")).alias("toxic"))


def toxicity_score(model: Classifier) -> Callable[[Column], Column]:
    """A column function that scores a text column; null counts as empty."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score([word_buckets(x.as_py()) for x in texts]), pa.float64())

    return lambda text: score(text.cast("binary"))


def is_toxic(model: Classifier, score: Column, lang: Column) -> Column:
    """The decision by the threshold of the text's language, or by the common one."""
    at = F.lit(model.thresholds.get(None, 0.5))
    for language, threshold in sorted((k, v) for k, v in model.thresholds.items() if k is not None):
        at = F.when(lang == language, threshold).otherwise(at)
    return score >= at


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is never learnt from.

    Returns doc_id, held_out, score, predicted (score of 0.5 or more) and
    toxic, the decision by the threshold of the document's language.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    judged = judge(docs, labels, ~held_out, [F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out")])
    return judged.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")
