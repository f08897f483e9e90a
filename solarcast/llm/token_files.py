"""Token-id files: documents in doc_id order, Re-Pair compressed in shards.

Odd input: a NULL or empty text is one end id; rows that repeat a doc_id are
separate documents next to each other; documents without a doc_id come first;
an empty table gives no file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.llm import repair
from solarcast.llm.shared_files import read_file, write_file
from solarcast.llm.texts import slices
from solarcast.llm.tokens import END_ID, coder
from solarcast.plans.run import Run

# A shard is closed when it holds this many ids.
SHARD_IDS = 3_000_000

MANIFEST = "part int, shard int, path string, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, tokenizer: str, run: Run) -> DataFrame:
    """Encode and write every document; returns one manifest row per file, with ``start``.

    ``start`` is the number of ids in all earlier files.
    """
    folder = run.table_path("shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(tokenizer).encode
        end = np.array([END_ID], "<u4").tobytes()
        part, shard, held, keys, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            lengths = np.array([len(h) // 4 for h in held], np.int64)
            made = repair.compress(np.frombuffer(b"".join(held), "<u4"), lengths)
            named = [k is not None for k in keys]
            made |= {"doc_id": np.array([k or 0 for k in keys], np.int64), "named": np.array(named)}
            path = f"{folder}/{part:06d}-{shard:06d}.npz"
            write_file(path, repair.to_bytes(made))
            row = {"part": part, "shard": shard, "path": path, "n_docs": len(held), "n_ids": int(lengths.sum())}
            return pa.RecordBatch.from_pylist([row], schema)

        for rows in slices(batches, 1):
            for key, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist())):
                held.append(ids + end)
                keys.append(key)
                size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield close()
                    shard, held, keys, size = shard + 1, [], [], 0
        if held:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()),
                        ("n_docs", pa.int64()), ("n_ids", pa.int64())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = run.save(ordered.mapInArrow(write, MANIFEST), "manifest")
    # Starts within a part, then the parts' own starts: no window spans all files but the one over part totals.
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("part", before.alias("part_start"))
    return files.join(totals, "part").withColumn(
        "start", F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` and its ``ids`` (little-endian 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                shard = repair.from_bytes(read_file(path))
                grammar = repair.Grammar(shard)
                cuts = np.r_[0, np.cumsum(shard["doc_symbols"])].tolist()
                doc_ids = [k if named else None for k, named in zip(shard["doc_id"].tolist(), shard["named"])]
                for some in range(0, len(doc_ids), 500):
                    ends = cuts[some:some + 501]
                    symbols = shard["symbols"][ends[0]:ends[-1]]
                    data = grammar.decode(symbols).astype("<u4").tobytes()
                    sizes = np.add.reduceat(grammar.size[symbols], np.array(ends[:-1]) - ends[0])
                    at = np.r_[0, 4 * np.cumsum(sizes)].tolist()
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[some:some + 500], pa.int64()), pa.array(starts),
                         pa.array([data[i:j] for i, j in zip(at, at[1:])], pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    # As many tasks as files: a stated number is not merged into fewer by adaptive execution.
    files = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")
