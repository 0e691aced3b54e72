"""A hidden Markov language model of a corpus.

Each text is a walk over latent states that emit its words and, last, an end
mark. Baum-Welch passes add up expected counts across all partitions of the
training texts; the forward recursion, rescaled at each word, gives the exact
likelihood of a text. The first passes read one share of the texts each, so the
states take shape on every text at the cost of a single pass; the last ones read
all texts.

A state emits one of the `vocabulary` commonest words, the end mark, or a class
of rarer words, which share their last two bytes. A rarer word is then drawn
from its class by its count, independent of the state. So the tables that every
task needs are bounded, while all words of the corpus count: the part of rare
words is a join on the word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.components import keep_lineage_short, remove_own, shared_folder
from plateflow.llm.words import Words, mix

STATES = 8
VOCABULARY = 30_000
CLASSES = 1024
#: Shares of the training texts. Each shapes the states once, in turn.
SHARES = 16
#: How fast the counts of earlier shares fade: the k-th share weighs (k + 1) ** -FADE.
FADE = 0.3
#: Passes over all training texts that follow.
PASSES = 2
#: Words of texts that are walked through side by side.
BATCH_WORDS = 600_000

#: Leading bits of a word's hash that narrow down its place among the common words.
_LEADING = 17
_UPPER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _words(text: bytes | None) -> np.ndarray:
    """Hashes of the words, whose lowest bits are the class of the last two bytes."""
    words = Words((text or b"").translate(_UPPER))
    last = words.bytes[words.stops - 1].astype(np.uint64)
    before = np.where(words.stops - words.starts > 1, words.bytes[words.stops - 2], 0).astype(np.uint64)
    classes = np.uint64(CLASSES)
    return words.hashes() // classes * classes + mix(before * np.uint64(256) + last) % classes


@dataclass
class Model:
    """Symbols are the common words in order of their hash, then the classes, then the end."""

    common: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @property
    def end(self) -> int:
        return len(self.common) + CLASSES

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The text's symbols, with the end mark."""
        common, begins, most = self._index
        at = begins[(words >> np.uint64(64 - _LEADING)).view(np.int64)]
        for _ in range(most):
            at += common[at] < words
        known = (common[at] == words) & (at < len(self.common))
        return np.append(np.where(known, at, len(self.common) + (words % np.uint64(CLASSES)).astype(np.int64)), self.end)

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Common words and a last mark, where those of each run of leading bits begin, and the most in a run."""
        runs = np.bincount((self.common >> np.uint64(64 - _LEADING)).astype(np.int64), minlength=1 << _LEADING)
        return np.append(self.common, np.uint64(2**64 - 1)), np.cumsum(runs) - runs, int(runs.max())

    def _walk(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The forward recursion over `texts` side by side, the longest first.

        Words are laid out step by step: the first word of every text, then the
        second of those that have one, and so on, so memory follows the number of
        words however much the lengths differ. Returns where each step begins, each
        word's place, and by place the symbol, its emissions, the states and the scale.
        """
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(texts), np.int64)
        rank[order] = np.arange(len(texts))
        live = len(texts) - np.searchsorted(lengths[order[::-1]], np.arange(lengths.max()), side="right")
        begins = np.concatenate([[0], np.cumsum(live)])
        step = np.arange(begins[-1]) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = begins[step] + np.repeat(rank, lengths)
        symbols = np.empty(len(place), np.int32)
        symbols[place] = np.concatenate(texts)
        emitted = self.emit[symbols]
        states, scales = np.empty_like(emitted), np.empty((len(place), 1), np.float32)
        edges, ones, before = begins.tolist(), np.ones((STATES, 1), np.float32), None
        for a, b in zip(edges, edges[1:]):
            state, scale = states[a:b], scales[a:b]
            if before is None:
                state[:] = self.start
            else:
                np.matmul(before[: b - a], self.move, out=state)
            state *= emitted[a:b]
            np.matmul(state, ones, out=scale)
            state /= scale
            before = state
        return begins, place, symbols, emitted, states, scales

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log likelihood of each text, given as symbols with the end mark."""
        _, place, *_, scales = self._walk(texts)
        lengths = np.array([len(t) for t in texts])
        return np.add.reduceat(np.log(scales[:, 0].astype(float))[place], np.cumsum(lengths) - lengths)

    def expect(self, texts: list[np.ndarray], counts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        """Adds the expected counts of starts, moves and emissions in `texts`."""
        start, move, emit = counts
        begins, _, symbols, ahead, states, scales = self._walk(texts)
        ahead /= scales
        after, edges, back = np.ones_like(states), begins.tolist(), np.ascontiguousarray(self.move.T)
        for t in range(len(edges) - 2, 0, -1):
            a, b, before = edges[t], edges[t + 1], edges[t - 1]
            step = ahead[a:b]
            step *= after[a:b]
            np.matmul(step, back, out=after[before : before + b - a])
        first, live = edges[1], np.diff(begins)
        previous = np.arange(first, len(symbols)) - np.repeat(live[:-1], live[1:])
        move += self.move * (states[previous].T @ ahead[first:])
        held = states * after
        start += held[:first].sum(axis=0)
        for k in range(STATES):
            emit[:, k] += np.bincount(symbols, held[:, k], minlength=len(emit))

    def improved(self, counts: tuple[np.ndarray, np.ndarray, np.ndarray], usual: np.ndarray) -> Model:
        """The model that fits the expected counts best; `usual` is each symbol's share overall."""
        start, move, emit = counts[0] + 0.1, counts[1] + 0.1, counts[2] + usual[:, None] * 50
        return Model(self.common, *(x.astype(np.float32) for x in (start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))))


def _side_by_side(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Batches of about BATCH_WORDS words."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def _empty_counts(model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros(model.emit.shape)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, times) over all texts of `docs`, by the words' hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = np.unique(np.concatenate([_words(x.as_py()) for x in batch["text"]] or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def most_frequent(counts: DataFrame, vocabulary: int = VOCABULARY) -> tuple[np.ndarray, np.ndarray]:
    """The commonest words in order of their hash, and their numbers."""
    # Stored first, as the driver would otherwise get as many rows from each partition.
    top = keep_lineage_short(counts.orderBy(F.desc("times"), "word").limit(vocabulary).select("word", "times")).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], top["times"].to_numpy(np.int64)[order]


def _store_symbols(docs: DataFrame, common: np.ndarray, path: str) -> DataFrame:
    """Each text's symbols as 32-bit numbers, with its share.

    Files are sorted by share, so a pass over one share skips the pages of the others.
    """
    model = docs.sparkSession.sparkContext.broadcast(Model(common, *[np.empty(0)] * 3))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = [model.value.symbols(_words(x.as_py())).astype(np.int32).tobytes() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["share"], pa.array(symbols, pa.binary())], ["share", "symbols"])

    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARES)).cast("int").alias("share")
    schema = "share int, symbols binary"
    docs.select(share, "text").mapInArrow(encode, schema).sortWithinPartitions("share").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _pass(texts: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts over all `texts` (symbols). Tasks send one row for each symbol that they saw."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        counts = _empty_counts(model)
        for batch in batches:
            for group in _side_by_side(sorted((np.frombuffer(x.as_py(), np.int32) for x in batch["symbols"]), key=len)):
                model.expect(group, counts)
        rows = np.concatenate([counts[2], counts[1], counts[0][None]])
        at = np.flatnonzero(rows.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(x) for x in rows[at].T)], ["at", *(f"s{k}" for k in range(STATES))])

    schema = "at long, " + ", ".join(f"s{k} double" for k in range(STATES))
    summed = texts.select("symbols").mapInArrow(expect, schema).groupBy("at").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]).toPandas().to_numpy()
    shared.unpersist()
    rows = np.zeros((len(model.emit) + STATES + 1, STATES))
    rows[summed[:, 0].astype(int)] = summed[:, 1:]
    return rows[-1], rows[-1 - STATES : -1], rows[: -1 - STATES]


def train(docs: DataFrame, counts: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> Model:
    """Fits the model to `docs` (doc_id, text); `counts` is count_words(docs), `frequent` is most_frequent(counts).

    Each of SHARES passes reads its own share of the texts and blends its
    expected counts with those of the shares before. PASSES passes over all texts
    then set every probability. Texts are never cut, and what comes to one place
    is bounded by the vocabulary, not by the corpus. The texts' symbols are kept
    in the shared folder while the training runs.
    """
    common, times = frequent
    path = f"{shared_folder(docs.sparkSession)}/symbols-{uuid.uuid4().hex}"
    texts = _store_symbols(docs, common, path)
    in_class = np.zeros(CLASSES)
    for row in counts.groupBy(F.col("word").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(F.sum("times").alias("times")).collect():
        in_class[row["class"]] = row.times
    in_class -= np.bincount((common % np.uint64(CLASSES)).astype(np.int64), times, minlength=CLASSES)
    usual = np.concatenate([times, in_class, [texts.count()]]) + 0.01
    total = usual.sum()
    usual /= total

    noise = usual[:, None] * (np.random.default_rng(5).exponential(1, (len(usual), STATES)) + 0.05)
    stay = np.full((STATES, STATES), 0.3 / (STATES - 1), np.float32)
    np.fill_diagonal(stay, 0.7)
    model = Model(common, np.full(STATES, 1 / STATES, np.float32), stay, (noise / noise.sum(axis=0)).astype(np.float32))
    blend = None
    for share in range(SHARES):
        found = _pass(texts.filter(F.col("share") == share), model)
        if not found[0].any():
            continue
        found = [x * (total / found[2].sum()) for x in found]
        weight = (share + 1) ** -FADE
        blend = found if blend is None else [(1 - weight) * old + weight * new for old, new in zip(blend, found, strict=True)]
        model = model.improved(blend, usual)
    for _ in range(PASSES):
        model = model.improved(_pass(texts, model), usual)
    remove_own(docs.sparkSession, path)
    return model


SCORED = "doc_id {}, owner long, n_tokens long, n_common long, base double, likely double, rare array<struct<word:long,times:long>>"


def _score(shared) -> Callable:
    """Per text: the parts of its common words, and its rarer words with their number."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, base_logs = shared.value
        for batch in batches:
            words = [_words(x.as_py()) for x in batch["text"]]
            symbols = [model.symbols(x) for x in words]
            likely, start = np.empty(len(words)), 0
            order = np.argsort([len(x) for x in symbols], kind="stable")
            for group in _side_by_side(symbols[i] for i in order):
                likely[order[start : start + len(group)]] = model.forward(group)
                start += len(group)
            common = [x[x < len(model.common)] for x in symbols]
            rare = [np.unique(w[x[:-1] >= len(model.common)], return_counts=True) for w, x in zip(words, symbols, strict=True)]
            pairs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([r[0] for r in rare]).view(np.int64)), pa.array(np.concatenate([r[1] for r in rare]).astype(np.int64))], ["word", "times"])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["owner"], pa.array([len(x) for x in symbols], pa.int64()), pa.array([len(x) for x in common], pa.int64()),
                pa.array([float(base_logs[x].sum()) for x in common], pa.float64()), pa.array(likely / np.log(10)),
                pa.ListArray.from_arrays(np.cumsum([0, *(len(r[0]) for r in rare)]).astype(np.int32), pairs),
            ], ["doc_id", "owner", "n_tokens", "n_common", "base", "likely", "rare"])

    return score


def score_texts(docs: DataFrame, training: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """Trains on `training` and scores every row of `docs`; both have doc_id and text.

    Returns doc_id, n_tokens (words and the end mark), n_known (those seen in
    training), train_tokens, base_score (words drawn independently, with 0.1
    added to each count and one more word for all unseen ones) and score, both
    log10 probabilities. Null texts are empty and have the end mark only.
    A rarer word of a class is drawn by its count; all unseen ones of a class
    together get as much as its words that were seen once, plus one.
    """
    raw = [x.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("owner")) for x in (docs, training)]
    counts = keep_lineage_short(count_words(raw[1]))
    n_words, distinct, n_texts = *counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first(), training.count()
    frequent = most_frequent(counts, vocabulary)
    model = train(raw[1], counts, frequent)
    tokens, kinds = n_words + n_texts, distinct + (n_texts > 0)

    def base_log(times: Column) -> Column:
        return F.log10((times + 0.1) / (tokens + 0.1 * (kinds + 1)))

    times = frequent[1]
    base_logs = np.log10((times + 0.1) / (tokens + 0.1 * (kinds + 1)))
    least = int(times.min()) if len(times) else 0
    shared = docs.sparkSession.sparkContext.broadcast((model, base_logs))

    of_class = F.col("word").bitwiseAND(F.lit(CLASSES - 1))
    # Of the words at the least count some are common; they only add to their class's total.
    classes = counts.filter(F.col("times") <= least).groupBy(of_class.alias("class")).agg(
        F.sum("times").alias("in_class"), (F.count_if(F.col("times") == 1) + 1).alias("unseen"))
    scored = raw[0].mapInArrow(_score(shared), SCORED.format(docs.schema["doc_id"].dataType.simpleString()))
    # The first entry of each text carries its sums; its word is one that no count has.
    first = F.struct(F.col("owner").alias("word"), F.lit(0).cast("long").alias("times"))
    entries = scored.select(
        "doc_id", "owner", F.posexplode(F.concat(F.array(first), "rare")).alias("at", "entry"), "n_tokens", "n_common", "base", "likely",
    ).select("doc_id", "owner", "entry.*", *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ("n_tokens", "n_common", "base", "likely")])
    seen = F.coalesce("seen", F.lit(0))
    inside = F.when(seen > 0, seen).otherwise(F.coalesce("unseen", F.lit(1))) / (F.coalesce("in_class", F.lit(0)) + F.coalesce("unseen", F.lit(1)))
    valued = (
        entries.join(counts.select("word", F.col("times").alias("seen")), "word", "left").withColumn("class", of_class)
        .join(F.broadcast(classes), "class", "left")
        .select("doc_id", "owner", "n_tokens", "n_common", "base", "likely", F.when(seen > 0, F.col("times")).otherwise(0).alias("known"),
                (F.col("times") * base_log(seen)).alias("rare_base"), (F.col("times") * F.log10(inside)).alias("rare_likely"))
    )
    copies = F.count("n_tokens")
    summed = valued.groupBy("doc_id", "owner").agg(
        copies.alias("copies"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_common") + F.sum("known") / copies).cast("long").alias("n_words_known"),
        (F.max("base") + F.sum("rare_base") / copies).alias("base"), (F.max("likely") + F.sum("rare_likely") / copies).alias("score"))
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", "n_tokens", (F.col("n_words_known") + int(n_texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + base_log(F.lit(n_texts))).alias("base_score"), "score")


def run_text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of each document under a model of the corpus; a tenth of the ids is never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs, docs.filter(~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
