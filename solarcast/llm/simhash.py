"""SimHash near-duplicates: fingerprints, a grid join on segment counts, components.

Fingerprints are cut into two-bit segments. A fingerprint's embedding is the
number of set bits of each segment; the Manhattan distance of two embeddings
never exceeds the number of bits in which the fingerprints differ. With the
segments dealt into ``max_bits // 2 + 1`` parts, fingerprints within
``max_bits`` bits agree in some part up to a Manhattan distance of one. So each
distinct fingerprint looks in its own grid cell of every part and in the cells
one step up; what meets there is checked by both distances.

Odd input: a NULL or empty text has fingerprint zero and is linked like any
other; repeated rows fall into one class; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.components import connected_components
from solarcast.llm.texts import annotate
from solarcast.plans.run import Run

SEED = 42
SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
_BYTE_PLACE = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed long."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(ends + 1).tolist()]
    ends = [*ends.tolist(), len(line)]
    hashes = [xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts, ends[shingle - 1:] or ends[-1:])]
    # Set bits per position, from how often each value occurs in each of the eight bytes.
    octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    set_bits = np.einsum("bv,vi->bi", np.bincount(octets.ravel(), minlength=2048).reshape(8, 256).astype(float), _BYTE_BITS)
    return int(np.packbits(set_bits.ravel() * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``fp``."""

    def setup():
        return lambda texts: [[fingerprint(t.as_py(), shingle) for t in texts]]

    return annotate(docs, setup, "fp long", keep)


def embedding(fp):
    """Per two-bit segment its number of set bits in unary form: 00, 01 or 11."""
    x, shifted = fp, F.shiftrightunsigned(fp, 1)
    some = x.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW_BITS))
    both = x.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def links(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``fp`` that differ in up to ``max_bits`` bits."""
    parts = max_bits // 2 + 1
    cuts = [SEGMENTS * p // parts for p in range(parts + 1)]
    signed = lambda v: v - (1 << 64) if v >= 1 << 63 else v
    cells, steps = [], []
    for p in range(parts):
        mask = sum(3 << 2 * k for k in range(cuts[p], cuts[p + 1]))
        cell = F.col("e").bitwiseAND(F.lit(signed(mask)))
        cells.append(F.struct(F.lit(p).alias("part"), cell.alias("cell"), F.lit(False).alias("up")))
        for k in range(cuts[p], cuts[p + 1]):
            low, high = F.lit(signed(1 << 2 * k)), F.lit(signed(2 << 2 * k))
            has_low, has_high = cell.bitwiseAND(low) != 0, cell.bitwiseAND(high) != 0
            up = F.when(~has_low, cell.bitwiseOR(low)).when(~has_high, cell.bitwiseOR(high))
            steps.append(F.struct(F.lit(p).alias("part"), up.alias("cell"), F.lit(True).alias("up")))
    embedded = classes.select("fp", embedding(F.col("fp")).alias("e"))
    home = embedded.select(F.col("fp").alias("b"), F.col("e").alias("eb"), F.explode(F.array(*cells)).alias("c"))
    home = home.select("b", "eb", "c.part", "c.cell")
    probe = embedded.select(F.col("fp").alias("a"), F.col("e").alias("ea"), F.explode(F.array(*cells, *steps)).alias("c"))
    probe = probe.select("a", "ea", "c.part", "c.cell", "c.up").filter("cell is not null")
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_bits
    near = (
        (probe["part"] == home["part"]) & (probe["cell"] == home["cell"])
        & (F.col("up") | (F.col("a") < F.col("b"))) & apart("ea", "eb") & apart("a", "b")
    )
    return probe.join(home, near).select("a", "b")


def near_duplicates(docs: DataFrame, run: Run, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id it is linked to."""
    prints = run.save(fingerprints(docs, shingle, ["doc_id"]), "fingerprints")
    classes = run.save(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "classes")
    groups = connected_components(links(classes, max_bits), run)
    groups = groups.join(classes.withColumnRenamed("fp", "node"), "node")
    least = groups.groupBy("root").agg(F.min("first").alias("least"))
    joined = groups.join(least, "root").select(F.col("node").alias("fp"), "least")
    named = classes.join(joined, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, run: Run, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one doc_id
    are judged one by one. A row without a doc_id stays only where no row of its
    group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), run, shingle, max_bits)
    first = found.filter("doc_id = component_id").select(F.col("doc_id").alias("key"))
    # Exact repeats go first, so that no key is frequent in the join.
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(first, "key", "left_semi").select("row.*")
