"""Scoring texts by a smoothed word-count model and by a recurrent language model.

Word counts cover every training document. The most frequent words, a bounded
number, are sent to all tasks; a document's other words are looked up by a
join with the full count table, where no word is frequent enough to be a hot
key. The recurrent model is fitted to every training document too, by tasks
whose weights are averaged after each round. It knows the very frequent words;
any other word gets its probability from the model as a group, and its share of
the group from the counts.

Odd input: a NULL or empty text is one end mark; rows that repeat a doc_id are
scored one by one; without training documents every probability is that of
the smoothing alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm import recurrent
from solarcast.llm.texts import annotate, slices
from solarcast.plans.run import Run

END = b""  # no word is empty
SMOOTHING = 0.1
# Words whose counts are sent to every task, and words that the recurrent model tells apart by default.
FREQUENT = 100_000
KNOWN_TO_MODEL = 5000
# Every training document is fitted once, in this many rounds; the tasks' weights are averaged after each.
ROUNDS = 3
# Texts that a task fits side by side, if each lane then has so many tokens that the weights change often; tokens after which a long one is continued as another text.
LANES = 256
TOKENS_PER_LANE = 400
LONGEST_FITTED = 1000
# Tasks that average weights before the driver averages theirs.
AVERAGING_TASKS = 8
# Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 600_000


def words_of(text: str | None) -> list[bytes]:
    """A text's words with A-Z lower-cased, then the end mark."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all of ``docs``: column ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
        for part in slices(batches, 0):
            for text in part.column(0):
                held.update(words_of(text.as_py()))
            if len(held) > HELD_WORDS:
                yield flush()
                held.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ids(text: str | None, index: dict[bytes, int], other: int) -> np.ndarray:
    ids = np.array([index.get(w, other) for w in words_of(text)], np.int32)
    return np.minimum(ids, other)


def _average(fits: Iterator[tuple[int, bytes]]) -> tuple[int, np.ndarray | None]:
    """The mean of weights, each counted by the tokens it was fitted to, and all these tokens."""
    tokens, total = 0, None
    for n, weights in fits:
        part = n * np.frombuffer(weights, "<f4").astype(np.float64)
        tokens, total = tokens + n, part if total is None else total + part
    return tokens, None if total is None else total / tokens


def share_of_round(ids: np.ndarray, turn: int) -> list[np.ndarray]:
    """The texts in ``ids``, one after the other and each ended by 0, that are fitted in round ``turn``."""
    ends = np.flatnonzero(ids == 0) + 1
    texts = np.split(ids, ends[:-1])[turn::ROUNDS]
    return [part for t in texts for part in np.split(t, range(LONGEST_FITTED, len(t), LONGEST_FITTED))]


def train(docs: DataFrame, known: list[bytes], counts: np.ndarray, run: Run) -> recurrent.Recurrent:
    """The recurrent model, fitted to all of ``docs``.

    ``known`` are its words, the end mark first; ``counts`` says how often each
    occurs, and all others together. In each round every task fits the shared
    weights to a share of its own documents. The driver holds a few sets of
    weights, at any number of tasks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {w: i for i, w in enumerate(known)}
        for part in slices(batches, 0):
            ids = np.concatenate([_ids(t.as_py(), index, len(known)) for t in part.column(0)])
            yield pa.RecordBatch.from_arrays([pa.array([ids.astype("<u2").tobytes()], pa.binary())], ["ids"])

    encoded = run.save(docs.select("text").mapInArrow(encode, "ids binary"), "training_ids")
    model = recurrent.new_model(counts)
    row = lambda n, weights: pa.RecordBatch.from_arrays(
        [pa.array([n], pa.int64()), pa.array([weights.astype("<f4").tobytes()], pa.binary())], ["n", "weights"])
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def fit(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own = shared.value.with_vector(shared.value.to_vector())
            fitter, n = recurrent.Fitter(own), 0
            for ids in (i for batch in batches for i in batch.column(0)):
                texts = share_of_round(np.frombuffer(ids.as_py(), "<u2").astype(np.int32), turn)
                if texts:
                    size = sum(map(len, texts))
                    fitter.fit(texts, max(1, min(LANES, size // TOKENS_PER_LANE)), window=32, rate=0.015)
                    n += size
            if n:
                yield row(n, own.to_vector())

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, weights = _average((n.as_py(), w.as_py()) for batch in batches for n, w in zip(*batch.columns))
            if n:
                yield row(n, weights)

        fits = encoded.mapInArrow(fit, "n long, weights binary").repartition(AVERAGING_TASKS)
        n, weights = _average(fits.mapInArrow(average, "n long, weights binary").collect())
        model = model.with_vector(weights) if n else model
    return model


def score(docs: DataFrame, training: DataFrame, run: Run, keep: list[str], known_to_model: int = KNOWN_TO_MODEL) -> DataFrame:
    """Per document the columns ``keep`` and its scores (log10 of probabilities) under both models.

    The recurrent model tells the ``known_to_model`` most frequent words apart (fewer than 65,535).

    ``n_tokens`` counts the end mark, ``n_known`` the tokens found in
    ``training``, ``train_tokens`` all of its tokens.
    """
    counts = run.save(word_counts(training), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The least count of a frequent word, from how many words have each count: no task sends its own candidates.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()
    fits = sizes["n"][sizes["words"].cumsum() <= FREQUENT]
    least = int(fits.min()) if len(fits) else 1 << 62
    top = counts.filter((F.col("n") >= least) | (F.length("word") == 0)).toPandas()
    # The end mark first, then by frequency.
    top = top.assign(text=top["word"].map(len) > 0).sort_values(["text", "n", "word"], ascending=[True, False, True])
    frequent, sizes = [bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64)
    known = min(len(frequent), known_to_model + 1)
    others = total - int(sizes[:known].sum())
    model = train(training, frequent[:known], np.r_[sizes[:known], others], run) if total else None
    outside = others + SMOOTHING * (distinct - known + 1)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, np.log10(sizes + SMOOTHING), model))

    def setup():
        words, weight, model = shared.value
        index = {w: i for i, w in enumerate(words)}
        weight = np.r_[weight, 0.0]

        def compute(texts):
            cut = [words_of(t.as_py()) for t in texts]
            ids = [np.array([index.get(w, len(words)) for w in ws], np.int32) for ws in cut]
            rare = [Counter(w for w in ws if w not in index) for ws in cut]
            base = np.array([weight[i].sum() for i in ids])
            found = np.array([int((i < len(words)).sum()) for i in ids])
            other = np.array([weight[i[i >= known]].sum() for i in ids])
            n_other = np.array([int((i >= known).sum()) for i in ids])
            chain = recurrent.log_probabilities(model, [np.minimum(i, known) for i in ids]) if model else np.zeros(len(ids))
            return [[len(ws) for ws in cut], found, base, chain / np.log(10) + other - n_other * np.log10(outside),
                    [list(r) for r in rare], [list(r.values()) for r in rare]]

        return compute

    fields = "n_tokens long, found long, base double, chain double, rare array<binary>, times array<int>"
    made = annotate(docs, setup, fields, keep, slice_bytes=16 << 20).withColumn("row", F.monotonically_increasing_id())
    made = run.save(made, "documents")
    rare = made.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.col("r.rare").alias("word"), F.col("r.times").alias("times")
    )
    weight = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    rest = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(weight).alias("rare_weight"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_found")
    )
    whole = float(np.log10(total + SMOOTHING * (distinct + 1)))
    more = F.coalesce("rare_weight", F.lit(0.0))
    base = F.col("base") + more - F.col("n_tokens") * F.lit(whole)
    return made.join(rest, "row", "left").select(
        *keep, "n_tokens", (F.col("found") + F.coalesce("rare_found", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("chain") + more if model else base).alias("score"),
    )
