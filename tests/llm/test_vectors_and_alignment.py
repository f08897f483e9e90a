"""Embedding operators and token alignment against plain re-computations on small made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from solarcast.llm import alignment, lattice, whitening
from solarcast.plans.run import Run

VECTORS = "vec_id long, embedding array<float>, label int, levels string, first string"


def _vector_rows(vectors, labels, start=0):
    return [(start + i, None if v is None else [None if x is None else float(x) for x in v], label, "x", "y")
            for i, (v, label) in enumerate(zip(vectors, labels))]


def _covariance(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    y = x - x.mean(axis=0)
    return x, y, y.T @ y / len(y)


def _fit(df, run):
    rows = whitening.usual_length(whitening.fixed_point(df, "embedding", 64, 1_000_000, ["vec_id"]), run)
    return rows, whitening.fit(rows, 32)


def test_whitening_equals_eigenvectors(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(0, 1, (300, 12)) * np.logspace(0, -1.5, 12)) @ np.linalg.qr(draw.normal(size=(12, 12)))[0] * 3
    odd = [None, [1.0, None] + [0.0] * 10, [np.nan] * 12, [np.inf] * 12, [], [1.0, 2.0], [3e38] * 12]
    rows = _vector_rows([*vectors, vectors[0], *odd], [1] * 310)
    df = spark.createDataFrame(rows, VECTORS).repartition(4)
    levels, model = _fit(df, Run(spark, "whiten-test"))
    x, y, covariance = _covariance([*vectors, vectors[0]])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions.T[::-1]
    assert model.n == 301 and model.identity_error < 1e-9
    assert model.variances == pytest.approx(values, rel=1e-9)
    assert np.abs((model.components * directions).sum(axis=1)) == pytest.approx(np.ones(12), abs=1e-9)
    assert model.total_variance == pytest.approx(np.trace(covariance))
    found = {r.vec_id: r for r in whitening.whiten(levels, model, ["vec_id"]).collect()}
    assert set(found) == set(range(301))
    whole = x.astype(np.int64)
    for i in (0, 7, 300):
        assert found[i].deviation == int(((301 * whole[i] - whole.sum(axis=0)) ** 2).sum())
        sign = np.sign((model.components * directions).sum(axis=1))
        assert found[i].whitened == pytest.approx(sign * (directions @ y[i]) / np.sqrt(values), abs=1e-7)


def test_whitening_of_rows_in_few_dimensions(spark):
    draw = np.random.default_rng(2)
    flat = np.rint(draw.normal(0, 40, (200, 3))) @ np.array([[1, 0, 1, 2, 0], [0, 1, 1, 0, 0], [0, 0, 0, 1, 0]]) / 64
    _, model = _fit(spark.createDataFrame(_vector_rows(flat, [0] * 200), VECTORS), Run(spark, "whiten-flat"))
    values = np.linalg.eigvalsh(_covariance(flat)[2])[::-1][:3]
    assert model.variances == pytest.approx(values, rel=1e-6) and model.identity_error < 1e-4
    for rows in ([], [flat[0]], [flat[0]] * 5):
        df = spark.createDataFrame(_vector_rows(rows, [0] * 5), VECTORS)
        assert _fit(df, Run(spark, "whiten-none"))[1] is None


def test_deviations_beyond_long_are_missing():
    x = np.array([[1 << 40], [0]])
    model = whitening.Whitening(1 << 30, np.zeros(1, np.int64), np.zeros(1, np.int64), np.eye(1), np.ones(1), 1.0)
    assert model.deviations(x) == [None, 0]


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(0).normal(0, 1.5, (500, 8))
    point = lattice.nearest_point(x)
    assert len(lattice.NEIGHBOURS) == 240
    assert (point.sum(axis=1) % 4 == 0).all() and (np.ptp(point % 2, axis=1) == 0).all()
    away = ((2 * x - point) ** 2).sum(axis=1)
    assert all((((2 * x - point - v) ** 2).sum(axis=1) >= away - 1e-9).all() for v in lattice.NEIGHBOURS)


def _near_duplicates(rows, cosine=0.98):
    """Links and components by comparing all pairs."""
    usable = [r for r in rows if r[1] and r[2] is not None and all(x is not None and np.isfinite(np.float32(x)) for x in r[1]) and any(r[1])]
    links, parent = Counter(), {r[0]: r[0] for r in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    groups = defaultdict(list)
    for r in usable:
        groups[r[2], len(r[1])].append(r)
    for group in groups.values():
        v = np.array([r[1] for r in group], np.float32).astype(float)
        v /= np.linalg.norm(v, axis=1)[:, None]
        for i, j in zip(*np.nonzero(np.triu(v @ v.T >= cosine, 1))):
            a, b = group[i][0], group[j][0]
            links[a] += 1
            links[b] += 1
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {r[0]: (links[r[0]], find(r[0])) for r in rows}


@pytest.mark.parametrize("block", [1024, 40])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 1, (60, 32))
    near = [c + draw.normal(0, s, (k, 32)) for c, s, k in zip(centres, [0.05, 0.1, 0.13] * 20, [90, 12, 5, 1] * 15)]
    vectors = [*np.concatenate(near), *[centres[0]] * 30, -centres[0], centres[0] * 1e-20, centres[0] * 1e20,
               None, [], [0.0] * 32, [np.nan] * 32, [None] * 32, [1.0, 2.0], [1.0, 2.0]]
    labels = [int(x) for x in draw.integers(0, 2, len(vectors) - 5)] + [None, 0, 1, 1, 1]
    rows = _vector_rows(vectors, labels)
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = lattice.near_duplicates(df, Run(spark, "lattice-test"), "vec_id", "embedding", "label")
    expected = _near_duplicates(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert max(n for n, _ in expected.values()) > 60
    assert lattice.near_duplicates(df.limit(0), Run(spark, "lattice-none"), "vec_id", "embedding", "label").count() == 0


TEXTS = [
    "Hello, world! It's 2024.", "  two  spaces\n\nlines\tand tabs ", "Ärger über größere Äpfel – naïve café", "日本語のテキスト 😀👍🏽", "a" * 300,
    "<|endoftext|> and </s> <s> <0x41>", "already ▁ marked", None, "", " ", "\n", "Hello, world! It's 2024.", "nul \x00 byte", "é x y", "abcabc" * 40,
]


def _aligned(texts, a, b, folder):
    """Groups and links of every text, encoded whole and aligned token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    out = []
    for text in texts:
        ids = [first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")]
        pieces = [[side.pieces[i].as_py() for i in tokens] for side, tokens in zip((a, b), ids)]
        if not text or any(b"".join(p) != b" " + text.encode() for p in pieces):
            out.append([])
            continue
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in pieces]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [side.index(end) + 1 for side in ends]
            groups.append(tuple(tokens[i:j] for tokens, i, j in zip(ids, start, stop)))
            start = stop
        out.append(groups)
    return out


@pytest.mark.parametrize("frequent", [500_000, 20])
def test_alignment_equals_token_by_token(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    groups = _aligned(TEXTS, alignment.ByteTokenizer(paths[0]), alignment.PieceTokenizer(paths[1]), folder)
    links = [Counter((a, b) for ga, gb in g for a in ga for b in gb) for g in groups]
    count = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(most.get(a, 0), n)
    run = Run(spark, "alignment-test")
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, n_a int").repartition(2)
    aligned = run.save(alignment.align(docs, *paths, ["doc_id"]), "aligned")
    counts = run.save(alignment.with_best(alignment.pair_counts(aligned)), "counts")
    keep = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = {r.doc_id: r for r in alignment.score_links(aligned, counts, run, keep).collect()}
    assert len(found) == len(TEXTS) and sum(map(bool, groups)) >= 10
    written = lambda ids: ",".join(map(str, ids))
    for i, (g, pairs) in enumerate(zip(groups, links)):
        text = ";".join(f"{written(a)}|{written(b)}" for a, b in g)
        assert found[i].groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if g else ""), TEXTS[i]
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert found[i].n_links == sum(pairs.values())
        assert found[i].count_sum == sum(n * count[p] for p, n in pairs.items())
        assert found[i].n_best == sum(n for p, n in pairs.items() if count[p] == most[p[0]])


def test_many_links_are_worked_off_in_parts(monkeypatch):
    monkeypatch.setattr(alignment, "LARGE_GROUP", 2)
    folder = os.environ["TOKENIZER_DIR"]
    sides = alignment.ByteTokenizer(f"{folder}/byte_bpe_50k.json"), alignment.PieceTokenizer(f"{folder}/piece_bpe_32k.model")
    made = alignment.Aligned(TEXTS, *sides)
    rows = lambda: sorted(zip(*[sum((t[c].to_pylist() for t in made.links(1 << 20)), []) for c in ("doc", "pair", "times")]))
    whole = rows()
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 30)
    assert len(list(made.links(1 << 20))) > 3 and rows() == whole
