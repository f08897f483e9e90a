"""Alignment of two tokenizers' tokens over the same texts, and counts of linked token ids.

Both tokenizers' tokens are runs of the text's bytes. Where a token of each ends
at the same byte, the text is cut; the tokens between two cuts form a group, in
which every token of the one side is linked to every token of the other. The
work on a slice of texts is done on Arrow arrays: the ids lie in one flat list
with the number of their document, running sums of the tokens' lengths give the
byte at which each ends, a hash join on these ends finds the cuts, and a hash
join on the group gives the links.

How many documents link a pair of ids is counted per slice and task, then
summed by Spark. The most frequent pairs, a bounded number, are sent to all
tasks; the others are looked up by a join.

Odd input: a NULL or empty text has no tokens, nor has a text that one of the
tokenizers does not give back byte for byte; repeated rows are documents of
their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.texts import annotate
from solarcast.llm.tokens import Coder
from solarcast.plans.run import Run

# Text bytes aligned at once.
SLICE_BYTES = 1 << 20
# Links that are expanded at once; texts with more are worked off in parts.
LINKS_AT_ONCE = 8_000_000
# Groups with more links first reduce repeated ids to one.
LARGE_GROUP = 64
# Distinct pairs whose counts are sent to every task, and that a counting task holds.
FREQUENT = 500_000
HELD_PAIRS = 2_000_000
# Parts of texts whose ids one side remembers.
KNOWN_PARTS = 600_000

_SPACE = "▁"


class ByteTokenizer:
    """A byte-level BPE: each character of an entry stands for one byte."""

    def __init__(self, path: str):
        self.coder = Coder(path, after_space=True, plain=True)
        model = self.coder.tokenizer
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]
        self.pieces = pa.array([bytes(byte_of.get(c, 63) for c in e) for e in entries], pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids (little-endian, 32 bits) of each text with a space before it."""
        return self.coder.encode(texts)


class PieceTokenizer:
    """A sentencepiece model with byte fallback, which itself puts a space before the text.

    None of its pieces goes on after a space, so the parts between single
    spaces can be encoded alone, and known ones looked up.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        entries = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        if any(_SPACE in e.lstrip(_SPACE) for e in entries):
            raise ValueError(f"{path} has pieces that span words")
        raw = lambda i, e: bytes([int(e[3:5], 16)]) if self.model.is_byte(i) else e.replace(_SPACE, " ").encode()
        self.pieces = pa.array([raw(i, e) for i, e in enumerate(entries)], pa.binary())
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids (little-endian, 32 bits) of each text."""
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        cut = [None if "  " in t or t[:1] == " " or t[-1:] == " " else t.split(" ") if t else [] for t in texts]
        new = list({p for parts in cut if parts for p in parts if p not in self.known})
        self.known.update(zip(new, self._ids(new)))
        whole = iter(self._ids([t for t, parts in zip(texts, cut) if parts is None]))
        return [next(whole) if parts is None else b"".join(map(self.known.__getitem__, parts)) for parts in cut]


def _lists(ids: list[bytes]) -> pa.ListArray:
    cuts = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(i) // 4 for i in ids], out=cuts[1:])
    return pa.ListArray.from_arrays(cuts, np.frombuffer(b"".join(ids), "<i4"))


class Tokens:
    """One side's tokens of a slice of texts: their ids, documents, and the byte of the slice where each ends."""

    def __init__(self, ids: pa.ListArray, pieces: pa.Array):
        self.ids, self.doc = pc.list_flatten(ids), pc.list_parent_indices(ids).cast(pa.int64())
        self.bytes = pieces.take(self.ids)
        running = np.r_[0, pc.cumulative_sum(pc.binary_length(self.bytes).cast(pa.int64())).to_numpy()]
        self.cuts = running[ids.offsets.to_numpy()]  # where each document starts, in bytes
        self.end = running[1:]

    def gives_back(self, texts: list[bytes]) -> np.ndarray:
        """Whether each document's tokens join to its text."""
        data = self.bytes.buffers()[2]
        joined = data.to_pybytes() if data is not None else b""
        cuts = self.cuts.tolist()
        return np.array([joined[i:j] == t for t, i, j in zip(texts, cuts, cuts[1:])], bool)


class Aligned:
    """A slice of texts with the tokens of both sides in groups."""

    def __init__(self, texts: list[str | None], a: ByteTokenizer, b: PieceTokenizer):
        texts = [t or "" for t in texts]
        ids = [a.encode(texts), b.encode(texts)]
        sides = [Tokens(_lists(i), t.pieces) for i, t in zip(ids, (a, b))]
        plain = [b" " + t.encode() if t else b"" for t in texts]
        good = sides[0].gives_back(plain) & sides[1].gives_back(plain)
        if not good.all():
            ids = [[i if g else b"" for i, g in zip(side, good)] for side in ids]
            sides = [Tokens(_lists(i), t.pieces) for i, t in zip(ids, (a, b))]
        self.n, self.sides = len(texts), sides
        self.counts = [np.array([len(i) // 4 for i in side], np.int64) for side in ids]
        # Both sides' documents have the same bytes, so an end in the slice says which document it is in.
        ends = [pa.table({"end": s.end, f"at{k}": np.arange(len(s.end))}) for k, s in enumerate(sides)]
        common = ends[0].join(ends[1], "end", join_type="inner", use_threads=False)
        # A token's group: how many cuts lie before its end. Cuts follow each other in the same order on both sides.
        self.group = []
        for k, side in enumerate(sides):
            cut = np.zeros(len(side.end), np.int64)
            cut[common[f"at{k}"].to_numpy()] = 1
            self.group.append(np.cumsum(cut) - cut)
            last = cut == 1
        self.n_groups = common.num_rows
        self.sizes = [np.bincount(g, minlength=self.n_groups) for g in self.group]
        self.group_doc = sides[1].doc.to_numpy()[last]

    def per_document(self, group_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.group_doc, group_values, self.n).astype(np.int64)

    def digests(self, texts: "Writing") -> list[str]:
        """Per document the SHA-256 of its groups in writing, '' without tokens."""
        (ga, gb), (na, nb) = self.group, self.sizes
        if not len(ga):
            return [""] * self.n
        place_a = np.arange(len(ga)) + (np.cumsum(nb) - nb)[ga]
        place_b = np.arange(len(gb)) + np.cumsum(na)[gb]
        last = lambda g: np.r_[g[1:] != g[:-1], True]
        doc_b = self.sides[1].doc.to_numpy()
        which = np.empty(len(ga) + len(gb), np.int64)
        which[place_a] = texts.a(self.sides[0].ids.to_numpy(), last(ga))
        which[place_b] = texts.b(self.sides[1].ids.to_numpy(), last(gb), last(doc_b))
        written = texts.words.take(pa.array(which))
        ends = np.frombuffer(written.buffers()[1], np.int32, len(which) + 1)
        cuts = ends[np.r_[0, np.cumsum(self.counts[0] + self.counts[1])]].tolist()
        data = written.buffers()[2].to_pybytes()
        return [hashlib.sha256(data[i:j]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]

    def links(self, width: int) -> Iterator[pa.Table]:
        """Linked pairs, each once per document: ``doc``, ``pair`` (``a * width + b``) and how often, ``times``.

        Several tables where there are very many links; no pair is in two of them.
        """
        products = self.sizes[0] * self.sizes[1]
        tables = []
        for k, name in enumerate("ab"):
            side = pa.table({"group": self.group[k], name: self.sides[k].ids.cast(pa.int64())})
            large = pa.array(products[self.group[k]] > LARGE_GROUP)
            few = side.filter(pc.invert(large)).append_column("n" + name, pa.array(np.ones(len(large) - pc.sum(large).as_py() if len(large) else 0, np.int64)))
            many = side.filter(large).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
            tables.append(pa.concat_tables([few, many.rename_columns(few.column_names)]))
        a, b = tables
        distinct = np.bincount(a["group"], minlength=self.n_groups) * np.bincount(b["group"], minlength=self.n_groups)
        parts = int(distinct.sum() // LINKS_AT_ONCE + 1)
        docs = pa.array(self.group_doc)
        for part in range(parts):
            some = a if parts == 1 else a.filter(pa.array(a["a"].to_numpy() % parts == part))
            met = some.join(b, "group", join_type="inner", use_threads=False)
            pair = pc.add(pc.multiply(met["a"], width), met["b"])
            rows = pa.table({"doc": docs.take(met["group"]), "pair": pair, "times": pc.multiply(met["na"], met["nb"])})
            yield rows.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")]).rename_columns(["doc", "pair", "times"])


class Writing:
    """Ids in decimal digits with the mark that follows each: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        marked = lambda n, mark: [b"%d%s" % (i, mark) for i in range(n)]
        self.words = pa.array([
            *marked(size_a, b","), *marked(size_a, b"|"), *marked(size_b, b","), *marked(size_b, b";"), *marked(size_b, b"")], pa.binary())

    def a(self, ids: np.ndarray, ends_group: np.ndarray) -> np.ndarray:
        return ids + self.size_a * ends_group

    def b(self, ids: np.ndarray, ends_group: np.ndarray, ends_document: np.ndarray) -> np.ndarray:
        return 2 * self.size_a + ids + self.size_b * (ends_group.astype(np.int64) + ends_document)


def align(docs: DataFrame, byte_path: str, piece_path: str, keep: list[str]) -> DataFrame:
    """Per document columns ``keep``, its tokens, groups and links counted, and its distinct links.

    ``pairs`` and ``times`` hold 64- and 32-bit little-endian numbers: each
    linked pair of ids as ``a * 2**20 + b``, and how often the document links it.
    """

    def setup():
        a, b = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        texts = Writing(len(a.pieces), len(b.pieces))

        def compute(column: pa.Array) -> list:
            made = Aligned(column.to_pylist(), a, b)
            tables = [t for t in made.links(PAIR_WIDTH)]
            doc, pair, times = (np.concatenate([t[c].to_numpy() for t in tables]) for c in ("doc", "pair", "times"))
            order = np.argsort(doc, kind="stable")
            cuts = np.searchsorted(doc[order], np.arange(made.n + 1)).tolist()
            pair, times = pair[order].astype("<u8").tobytes(), times[order].astype("<u4").tobytes()
            return [
                *made.counts, made.per_document(np.ones(made.n_groups)), made.per_document(made.sizes[0] * made.sizes[1]),
                made.digests(texts), [pair[8 * i:8 * j] for i, j in zip(cuts, cuts[1:])], [times[4 * i:4 * j] for i, j in zip(cuts, cuts[1:])]]

        return compute

    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    return annotate(docs, setup, fields, keep, slice_bytes=SLICE_BYTES)


PAIR_WIDTH = 1 << 20


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each ``pair``, ``n``, and whether no pair with the same first id has more, ``best``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u8").astype(np.int64)
            fresh = pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)})
            both = fresh if held is None else pa.concat_tables([held, fresh])
            held = both.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
            if held.num_rows > HELD_PAIRS:
                yield from held.to_batches()
                held = None
        if held is not None:
            yield from held.to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts


def with_best(counts: DataFrame) -> DataFrame:
    """``counts`` with ``best``: whether no pair with the same first id is linked by more documents."""
    first = F.floor(F.col("pair") / PAIR_WIDTH).alias("a")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.select("pair", "n", first).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, run: Run, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``aligned``, ``n_best`` (links whose pair is ``best``) and ``count_sum`` (over links)."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("pairs")).orderBy(F.desc("n")).toPandas()
    fits = sizes[sizes["pairs"].cumsum() <= FREQUENT]
    least = int(fits["n"].min()) if len(fits) else 1 << 62
    top = counts.filter(F.col("n") >= least).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    source = aligned.select(*keep, "pairs", "times")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = batch.column(len(keep)), batch.column(len(keep) + 1)
            cuts = np.r_[0, np.cumsum(pc.binary_length(pairs).to_numpy() // 8)]
            pair = np.frombuffer(b"".join(pairs.to_pylist()), "<u8").astype(np.int64)
            often = np.frombuffer(b"".join(times.to_pylist()), "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            at = at[found]
            total = lambda values: np.diff(np.r_[0, np.cumsum(values)][cuts])
            sums = np.zeros((2, len(pair)), np.int64)
            sums[0, found], sums[1, found] = best[at] * often[found], n[at] * often[found]
            rest = np.r_[0, np.cumsum(~found)][cuts].astype(np.int32)
            lists = [pa.ListArray.from_arrays(rest, pa.array(v[~found])) for v in (pair, often)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(total(sums[0])), pa.array(total(sums[1])), *lists],
                [*keep, "n_best", "count_sum", "pair", "often"])

    kept = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in keep)
    made = source.mapInArrow(score, f"{kept}, n_best long, count_sum long, pair array<long>, often array<long>")
    made = run.save(made.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = made.select("row", F.explode(F.arrays_zip("pair", "often")).alias("r")).select("row", "r.pair", "r.often")
    times = F.col("often")
    more = rare.join(counts.filter(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), times).otherwise(0)).alias("more_best"), F.sum(times * F.col("n")).alias("more_sum"))
    return made.join(more, "row", "left").select(
        *keep, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
