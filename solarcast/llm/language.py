"""Language identification by nearest centroids of character n-grams.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and scaled to
length one. Each language has a few centroids, found by clustering a bounded
sample of its labelled texts; a text takes the language of the centroid with
the largest cosine. A text farther from its centroid than nearly all of that
language's training texts is marked as rejected.

Odd input: a NULL text or one without a letter is ``und`` with score 0; rows
without a language are not learned from; with nothing to learn from, every
text is ``und``.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.texts import annotate

SIZE = 4096
CENTROIDS = 3
# Labelled texts per language that the centroids are fitted to, on average.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"

# Letters keep their (lower-case) byte, bytes outside ASCII stay, everything else is a gap.
_FOLD = np.array([ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in a text."""
    raw = _FOLD[np.frombuffer(f" {text} ".encode(), np.uint8)]
    code = (raw[:-2] * np.uint32(0x9E3779B1)) ^ (raw[1:-1] * np.uint32(0x85EBCA77)) ^ (raw[2:] * np.uint32(0xC2B2AE3D))
    gaps = (raw[:-2] == 32) & (raw[1:-1] == 32)
    return np.bincount((code >> np.uint32(20))[~gaps], minlength=SIZE)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of TF-IDF weights, each scaled to length one."""
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from texts that lie far apart."""
    centres = [x.mean(axis=0)]
    for _ in range(min(k, len(x)) - 1):
        centres.append(x[np.max(x @ np.array(centres).T, axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        for j in range(len(centres)):
            if (own == j).any():
                centres[j] = x[own == j].mean(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def train(labelled: DataFrame) -> dict | None:
    """Centroids per language from the ``text`` and ``lang`` columns of ``labelled``.

    About SAMPLE_PER_LANGUAGE different texts of each language are used, chosen
    by a hash of the text; copies count once. Each language is clustered in a task of its own; the driver
    receives only trigram weights and centroids.
    """
    labelled = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    shares = {r["lang"]: min(1.0, SAMPLE_PER_LANGUAGE / r["count"]) for r in sizes.collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*[F.lit(v) for pair in shares.items() for v in pair]), F.col("lang"))
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()

    def setup():
        return lambda texts: [[np.minimum(trigram_counts(t.as_py()), 65535).astype("<u2").tobytes() for t in texts]]

    vectors = annotate(drawn, setup, "counts binary", ["lang"])
    matrix = lambda rows: np.stack([np.frombuffer(b, "<u2") for b in rows["counts"].sort_values()])

    def frequencies(rows: pd.DataFrame) -> pd.DataFrame:
        found = (matrix(rows) > 0).sum(axis=0)
        return pd.DataFrame({"n": [len(rows)], "found": [found.tolist()]})

    totals = vectors.groupBy("lang").applyInPandas(frequencies, "n long, found array<long>").toPandas()
    if totals.empty:
        return None
    n, found = totals["n"].sum(), np.sum(np.array(totals["found"].tolist()), axis=0)
    idf = np.log((1 + n) / (1 + found)).astype(np.float32) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        x = unit_vectors(matrix(rows), idf)
        centres = cluster(x, CENTROIDS)
        limit = float(np.quantile((x @ centres.T).max(axis=1), 0.01))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "limit": limit, "centre": [c.tolist() for c in centres]})

    made = vectors.groupBy("lang").applyInPandas(centroids, "lang string, limit double, centre array<float>").toPandas()
    made = made.sort_values("lang", kind="stable")
    return {
        "idf": idf, "lang": made["lang"].to_numpy(object), "limit": made["limit"].to_numpy(),
        "centres": np.array(made["centre"].tolist(), np.float32),
    }


def predict(docs: DataFrame, model: dict | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        model = shared.value

        def compute(texts):
            n = len(texts)
            lang, score, rejected = np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool)
            rows = [(i, t) for i, t in enumerate(texts.to_pylist()) if t and model and any(map(str.isalpha, t))]
            for start in range(0, len(rows), 256):
                some = rows[start:start + 256]
                at = [i for i, _ in some]
                near = unit_vectors(np.stack([trigram_counts(t) for _, t in some]), model["idf"]) @ model["centres"].T
                best = near.argmax(axis=1)
                lang[at] = model["lang"][best]
                score[at] = np.clip(near[np.arange(len(at)), best], 0, 1)
                rejected[at] = score[at] < model["limit"][best]
            return [lang.tolist(), score, rejected]

        return compute

    return annotate(docs, setup, "lang_pred string, score double, rejected boolean", keep)
