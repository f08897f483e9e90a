"""Quality rules: document statistics, fixed limits, and boosted trees trained on labels.

Odd input: a NULL or empty text has no words and fails the length limit;
repeated rows are judged alike; an empty label table (or labels of one value
only) leaves the fixed limits alone in force; extra columns are passed
through by ``filter_documents`` and ignored elsewhere.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.boosting import Forest, fit_forest
from solarcast.llm.texts import annotate, sample_filter

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A document is rejected by the trees when it is more likely bad than good.
MIN_GOOD = 0.5

_SPACE_AND_CONTINUATION = bytes([*range(9, 14), 32, *range(0x80, 0xC0)])
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?.,;:"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of the trees, and the direction in which each may move the score for "good".
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_lines_per_word": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "upper_share": -1,
    "digit_share": 0,
    "marks_per_word": 0,
}


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the values of FEATURES for one text."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    chars = len(raw.translate(None, _SPACE_AND_CONTINUATION))
    without = lambda some: len(raw) - len(raw.translate(None, some))
    symbols = without(SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats_of_lines = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        found = np.zeros(n, bool)
        again = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        for shift in range(3):
            found[shift:shift + len(again)] |= again
        repeated = int(found.sum())
    many = max(n, 1)
    letters = max(chars, 1)
    features = [
        float(np.log1p(n)), chars / many, symbols / many, repeats_of_lines / many, repeated / many,
        len(set(words)) / many, without(_UPPER) / letters, without(_DIGITS) / letters, without(_MARKS) / many,
    ]
    return [n, chars, symbols, repeats_of_lines, repeated], features


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 8000) -> Forest | None:
    """Boosted trees fitted to a sample of about ``max_labels`` labelled documents.

    Only the sampled documents' statistics reach the driver. Returns None when
    the labels hold fewer than two values.
    """
    chosen = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.filter(sample_filter(chosen, "doc_id", max_labels)).select("doc_id", "quality")
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("quality"))

    def setup():
        return lambda texts: [[statistics(t.as_py())[1] for t in texts]]

    # The sampled labels are bounded by max_labels, so they may be broadcast.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = annotate(joined, setup, "features array<double>", ["quality", "doc_id"]).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if rows["quality"].nunique() < 2:
        return None
    x = np.array(rows["features"].tolist())
    monotone = {i: way for i, way in enumerate(FEATURES.values()) if way}
    return fit_forest(x, rows["quality"].to_numpy(float), monotone)


def score(docs: DataFrame, model: Forest | None, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``good`` (probability) and ``kept``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        forest = shared.value

        def compute(texts):
            both = [statistics(t.as_py()) for t in texts]
            counts = np.array([c for c, _ in both], np.int64).reshape(len(both), len(COUNTS))
            good = forest.probability(np.array([f for _, f in both])) if forest else np.ones(len(both))
            n_words, repeated = counts[:, 0], counts[:, 4]
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            return [*counts.T, failed, good, ~failed & (good >= MIN_GOOD)]

        return compute

    longs = ", ".join(f"{c} long" for c in COUNTS)
    return annotate(docs, setup, f"{longs}, base_failed boolean, good double, kept boolean", keep, text)


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    model = train(docs, labels)
    # Under other names no column of the input can clash with the judgement's own.
    inner = docs.toDF(*[f"in_{c}" for c in docs.columns])
    return score(inner, model, inner.columns, "in_text").filter("kept").select(inner.columns).toDF(*docs.columns)
