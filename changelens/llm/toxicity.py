"""Toxicity of texts by a convolutional classifier over hashed word embeddings.

A word's vector is the sum of hashed embeddings of the whole word and of its
openings, so inflected and compound forms share evidence. Filters of several
widths slide over the words, each keeps its strongest response in the text,
and a logistic layer weighs those. The network learns from all labelled texts
in the tasks that read them. A threshold for each language, which is guessed
from the words alone, is folded into the score, so 0.5 is always the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.language_id import held_out
from changelens.llm.texts import LOWER, SpanHasher, annotate, byte_set, byte_view, discard, in_tasks, runs, saved, word_spans

NOT_LETTERS = byte_set(lambda b: not (97 <= b <= 122 or b >= 128))
BUCKETS = 1 << 18
#: Bytes of a word that its further embeddings cover, besides the whole word.
OPENINGS = (4, 6)
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
EPOCHS, RATE, BATCH = 3, 0.02, 64
#: Steps of a logit between which thresholds do not tell.
GRID = 100
#: Up to so many labels are broadcast to the texts; beyond, both are shuffled once.
BROADCAST_LABELS = 2_000_000


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (one column for the word and one for each opening), and each text's first word."""
    data, offsets = byte_view(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_LETTERS)
    spans = SpanHasher(data)
    columns = [spans(starts, ends), *(spans(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in OPENINGS)]
    return np.stack([(c % np.uint64(BUCKETS)).astype(np.int32) for c in columns], axis=1), first


@dataclass
class ToxicityModel:
    vectors: np.ndarray  # BUCKETS x DIMENSIONS
    filters: list[np.ndarray]  # for each width: width x DIMENSIONS x FILTERS
    weights: np.ndarray  # of the strongest responses
    bias: float
    languages: np.ndarray  # BUCKETS x languages: log-odds of each word
    shifts: np.ndarray  # threshold of each language, as a logit

    def responses(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in each text, never below zero, and the word at which it begins (-1: none)."""
        x = self.vectors[words].sum(axis=1)
        strongest, places = [], []
        length = np.diff(first)
        for w in self.filters:
            width = len(w)
            able = np.flatnonzero(length >= width)
            top = np.zeros((len(length), FILTERS), np.float32)
            at = np.full((len(length), FILTERS), -1)
            if len(able):
                z = sum(x[k : len(x) - width + 1 + k] @ w[k] for k in range(width))
                ends = np.minimum(first[1:] - width + 1, len(z))
                for i in able.tolist():
                    own = z[first[i] : ends[i]]
                    best = own.argmax(axis=0)
                    top[i] = own[best, np.arange(FILTERS)]
                    at[i] = first[i] + best
            at[top <= 0] = -1
            strongest.append(np.maximum(top, 0))
            places.append(at)
        return np.concatenate(strongest, axis=1), np.concatenate(places, axis=1)

    def language(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[words[:, 0]], axis=0, dtype=np.float64)])
        return (total[first[1:]] - total[first[:-1]]).argmax(axis=1)

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return (self.responses(words, first)[0] @ self.weights + self.bias).astype(float)

    def scores(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(words, first) - self.shifts[self.language(words, first)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(seen: np.ndarray, texts: int, others: np.ndarray, other_texts: int, smooth: float = 2.0) -> np.ndarray:
    """How much likelier each bucket is to occur in some texts than in others, from the numbers of texts that hold it."""
    if not texts or not other_texts:
        return np.zeros(len(seen), np.float32)
    share = texts / (texts + other_texts)
    return np.log((seen + smooth * share) / texts * other_texts / (others + smooth * (1 - share))).astype(np.float32)


def count_words(texts: DataFrame) -> dict[str, np.ndarray]:
    """Texts that hold each bucket, and at the end all texts, for ``toxic``, ``clean`` and each ``lang:`` name."""

    def work(batches: Iterator[pa.RecordBatch]):
        seen: dict[str, np.ndarray] = {}

        def add(kind: str, chosen: np.ndarray, pairs: np.ndarray) -> None:
            held = pairs[chosen[pairs // BUCKETS]] % BUCKETS
            counts = seen.setdefault(kind, np.zeros(BUCKETS + 1, np.int64))
            counts[:-1] += np.bincount(held, minlength=BUCKETS)
            counts[-1] += chosen.sum()

        for run in runs(batches, "text"):
            words, first = word_buckets(run.column("text"))
            pairs = np.repeat(np.arange(run.num_rows), np.diff(first))[:, None] * BUCKETS + words
            toxic, whole = run.column("toxic").to_numpy(zero_copy_only=False).astype(bool), np.unique(pairs[:, 0])
            pairs = np.unique(pairs)
            add("toxic", toxic, pairs)
            add("clean", ~toxic, pairs)
            names = np.array([n or "" for n in run.column("lang").to_pylist()])
            for name in set(names.tolist()):
                add(f"lang:{name}", names == name, whole)
        for kind, counts in seen.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(held), pa.string()), pa.array(held.astype(np.int32)), pa.array(counts[held])], names=["kind", "bucket", "n"]
            )

    counted = in_tasks(texts.select("text", "toxic", "lang"), work, "kind string, bucket int, n bigint")
    # At most as many rows as the model has weights for words.
    found = counted.groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow()
    kinds, bucket, n = found["kind"].to_numpy().astype(str), found["bucket"].to_numpy(), found["n"].to_numpy()
    out = {}
    for kind in sorted(set(kinds.tolist())):
        out[kind] = np.zeros(BUCKETS + 1, np.int64)
        out[kind][bucket[kinds == kind]] = n[kinds == kind]
    return out


def first_model(counts: dict[str, np.ndarray], seed: int = 7) -> ToxicityModel:
    """A network whose first dimension is the words' log-odds, which gives the filters something to find from the first step on."""
    rng = np.random.default_rng(seed)
    toxic, clean = counts["toxic"], counts["clean"]
    vectors = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.clip(log_odds(toxic[:-1], toxic[-1], clean[:-1], clean[-1]), -4, 4) / 3
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
    size = FILTERS * len(WIDTHS)
    spoken = [n for kind, n in counts.items() if kind.startswith("lang:")]
    every = np.sum(spoken, axis=0)
    languages = np.stack([log_odds(n[:-1], n[-1], (every - n)[:-1], (every - n)[-1]) for n in spoken], axis=1)
    return ToxicityModel(vectors, filters, np.full(size, 1 / size, np.float32), -2.0, languages, np.zeros(len(spoken)))


def packed(model: ToxicityModel) -> np.ndarray:
    """A copy of all that the network learns, in rows of ``DIMENSIONS`` numbers; the words come first."""
    rest = np.concatenate([*[f.ravel() for f in model.filters], model.weights, [model.bias]])
    rest = np.append(rest, np.zeros(-len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)
    return np.concatenate([model.vectors, rest]).astype(np.float32)


def unpack(model: ToxicityModel, rows: np.ndarray) -> None:
    model.vectors, rest, at = rows[:BUCKETS], rows[BUCKETS:].ravel(), 0
    for i, f in enumerate(model.filters):
        model.filters[i] = rest[at : at + f.size].reshape(f.shape)
        at += f.size
    model.weights, model.bias = rest[at : at + len(model.weights)], float(rest[at + len(model.weights)])


def descend(model: ToxicityModel, words: np.ndarray, first: np.ndarray, toxic: np.ndarray, weight: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the words at which a filter responds most get a gradient."""
    top, at = model.responses(words, first)
    error = (sigmoid(top @ model.weights + model.bias) - toxic) * weight
    back = (error[:, None] * model.weights).astype(np.float32)
    model.weights -= rate * (error @ top / len(toxic)).astype(np.float32)
    model.bias -= rate * float(error.mean())
    for k, f in enumerate(model.filters):
        text, column = np.nonzero(at[:, k * FILTERS : (k + 1) * FILTERS] >= 0)
        place, pull = at[text, k * FILTERS + column], back[text, k * FILTERS + column]
        for step in range(len(f)):
            vector = model.vectors[words[place + step]].sum(axis=1)
            gradient = np.zeros_like(f[step])
            np.add.at(gradient.T, column, pull[:, None] * vector)
            change = rate * pull[:, None] * f[step][:, column].T / len(toxic)
            f[step] -= rate * gradient / len(toxic)
            for slot in range(words.shape[1]):
                np.subtract.at(model.vectors, words[place + step, slot], change)


def train_network(texts: DataFrame, model: ToxicityModel, shares: tuple[float, float]) -> None:
    """Each task learns from all its texts, then what the tasks changed is averaged; so for a few rounds.

    ``shares`` are those of clean and of toxic texts, which weigh the same in sum.
    """
    names = [f"c{i}" for i in range(DIMENSIONS)]
    for epoch in range(EPOCHS):

        def work(batches: Iterator[pa.RecordBatch], rate: float = RATE / (1 + epoch)):
            before, rng = packed(model), np.random.default_rng(epoch)
            after = before.copy()
            unpack(model, after)
            for run in runs(batches, "text"):
                words, first = word_buckets(run.column("text"))
                toxic = run.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
                weight = np.where(toxic, 0.5 / shares[1], 0.5 / shares[0])
                for batch in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // BATCH)):
                    rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch.tolist()]).astype(np.int64)
                    begins = np.concatenate([[0], np.cumsum(np.diff(first)[batch])])
                    descend(model, words[rows], begins, toxic[batch], weight[batch], rate)
            change = packed(model) - before
            changed = np.flatnonzero(change.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(changed.astype(np.int32)), *(pa.array(c) for c in np.ascontiguousarray(change[changed].T))], names=["place", *names]
            )

        learned = in_tasks(texts.select("text", "toxic"), work, "place int, " + ", ".join(f"{c} float" for c in names))
        mean = learned.groupBy("place").agg(*[F.avg(c).alias(c) for c in names]).toArrow()  # no more rows than the model has
        rows = packed(model)
        rows[mean["place"].to_numpy()] += np.stack([mean[c].to_numpy() for c in names], axis=1).astype(np.float32)
        unpack(model, rows)


def calibrate(texts: DataFrame, model: ToxicityModel) -> None:
    """For each language, the logit that parts its labels with fewest errors, in the middle of the widest gap."""

    def work(columns: Iterator[pa.Array]):
        for column in columns:
            own = word_buckets(column)
            yield [model.language(*own).astype(np.int32), model.logits(*own)]

    found = annotate(texts, "struct<language: int, logit: double>", work, keep=["toxic"])
    place = F.round(F.col("found.logit") * GRID).cast("int")
    counts = found.groupBy(F.col("found.language").alias("language"), place.alias("place")).agg(
        F.count_if("row.toxic").alias("toxic"), F.count_if(~F.col("row.toxic")).alias("clean")
    )
    counts = counts.toArrow().sort_by([("language", "ascending"), ("place", "ascending")])  # a few thousand steps for each language
    language, place, toxic, clean = (counts[c].to_numpy() for c in ("language", "place", "toxic", "clean"))
    for k in range(model.languages.shape[1]):
        own = np.flatnonzero(language == k)
        if not toxic[own].any() or not clean[own].any():
            continue
        # Errors if the limit lies before place i: toxic texts below it, clean ones from it on.
        errors = np.concatenate([[0], np.cumsum(toxic[own])]) + np.concatenate([np.cumsum(clean[own][::-1])[::-1], [0]])
        edges = np.concatenate([[place[own[0]] - GRID], place[own], [place[own[-1]] + GRID]]) / GRID
        best = np.flatnonzero(errors == errors.min())
        at = best[np.argmax(edges[best + 1] - edges[best])]
        model.shifts[k] = (edges[at] + edges[at + 1]) / 2


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", toxic: str = "toxic",
) -> ToxicityModel | None:
    """Fit on every labelled text, whole; None if there are no toxic or no clean ones.

    Rows without a label or a text are left out. Languages only part the
    texts for the thresholds; the model guesses them from the words.
    """
    marked = labels.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("_id"), (F.col(toxic) > 0).alias("toxic"))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    small = marked.count() <= BROADCAST_LABELS
    # Every round reads the texts: where they are, or else from one table that has their labels.
    texts = texts.join(F.broadcast(marked), "_id") if small else saved(texts.join(marked, "_id"), "labelled-texts")
    counts = count_words(texts)
    model = None
    if "toxic" in counts and counts["toxic"][-1] and counts["clean"][-1]:
        model = first_model(counts)
        number = np.array([counts["clean"][-1], counts["toxic"][-1]], float)
        train_network(texts, model, tuple(number / number.sum()))
        calibrate(texts, model)
    if not small:
        discard(texts)
    return model


def score(docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row, score``: how likely each whole text is toxic, from 0 to 1, with the limit at 0.5.

    ``row`` has the kept columns (all by default). Null and empty texts score
    like any text without words; without a model every score is 0.
    """

    def work(columns: Iterator[pa.Array]):
        for column in columns:
            yield [model.scores(*word_buckets(column)) if model else np.zeros(len(column))]

    return annotate(docs, "struct<score: double>", work, text, keep).select("row", "found.score")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that score below 0.5, all columns as they are; learned from the labels of rows not held out."""
    model = train(docs.where(~held_out(F.col("doc_id"))), labels)
    return score(docs, model).where("score < 0.5").select("row.*")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs.where(~held_out(F.col("doc_id"))), labels)
    return score(docs, model, keep=["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
