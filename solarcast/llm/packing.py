"""Packing documents into training sequences by minimum bin slack.

Texts longer than a sequence are cut into full sequences and a rest. The rests
of a pool of documents are packed window by window: the longest rest opens the
window, and a subset-sum table (one bit per reachable fill, in a Python
integer) finds which of the other lengths fill it closest to capacity; walking
back through the table gives how many rests of each length to take. What is
left of a pool at the end is cut into sequences whose lengths are powers of
two, which need no padding.

Odd input: a NULL or empty text is one end id; repeated rows are packed one by
one; an empty table gives no sequence; input columns other than ``doc_id``
are not returned.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from solarcast.llm.texts import slices
from solarcast.llm.tokens import END_ID, coder

CAPACITY = 4096
# Rests packed together by one task, at most; bounds its memory.
POOL = 8192


def fill(counts: dict[int, int], order: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as possible.

    ``counts`` has the pieces of each length, ``order`` the lengths, ascending.
    Bit s of a table is set when some choice has the sum s. The search ends
    early once the room is filled.
    """
    usable = (1 << room + 1) - 1
    tables, steps = [1], []
    for at in range(bisect_right(order, room) - 1, -1, -1):
        # Counts in binary parts: every number of pieces up to the count can be formed.
        length = order[at]
        left, part = min(counts[length], room // length), 1
        while left:
            take = min(part, left)
            tables.append((tables[-1] | tables[-1] << take * length) & usable)
            steps.append((length, take))
            left, part = left - take, part * 2
        if tables[-1] >> room & 1:
            break
    total, chosen = tables[-1].bit_length() - 1, defaultdict(int)
    for (length, take), before in zip(reversed(steps), reversed(tables[:-1])):
        if not before >> total & 1:
            chosen[length] += take
            total -= take * length
    return chosen


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) for pieces of the given sizes, none above ``capacity``.

    A window that even the best choice leaves with slack is dealt out again at
    the end, in sequences that are full or a power of two long.
    """
    by_length = defaultdict(list)
    for i, size in enumerate(sizes):
        by_length[size].append(i)
    counts, order = {n: len(v) for n, v in by_length.items()}, sorted(by_length)
    sequences, rest = [], []

    def take_out(length: int, pieces: int) -> list[tuple[int, int, int]]:
        counts[length] -= pieces
        if not counts[length]:
            del order[bisect_left(order, length)]
        return [(by_length[length].pop(), 0, length) for _ in range(pieces)]

    while order:
        longest = order[-1]
        window = take_out(longest, 1)
        for length, pieces in fill(counts, order, capacity - longest).items():
            window += take_out(length, pieces)
        if sum(n for _, _, n in window) == capacity:
            sequences.append(window)
        else:
            rest += window
    left = sum(n for _, _, n in rest)
    pieces = rest[::-1]
    while left:
        room = min(capacity, 1 << left.bit_length() - 1)
        left -= room
        window = []
        while room:
            i, start, n = pieces.pop()
            take = min(n, room)
            window.append((i, start, take))
            room -= take
            if take < n:
                pieces.append((i, start + take, n - take))
        sequences.append(window)
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document, place there, ``ids``, and place in a sequence.

    Each input partition is packed on its own, without a shuffle.
    ``sequence_id`` joins the partition's number and the sequence's number in it.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(tokenizer).encode
        end = np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        rests, rows = [], []

        def add(window):
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def flush():
            for window in pack([len(ids) // 4 for _, _, ids, _ in rests], capacity):
                pieces = [(rests[i], start, n) for i, start, n in window]
                add([(doc, at + start, ids[4 * start:4 * (start + n)], total) for (doc, at, ids, total), start, n in pieces])
            rests.clear()

        def batch():
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return made

        for part in slices(batches, 1):
            for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                ids += end
                total, whole = len(ids) // 4, len(ids) // 4 // capacity * capacity
                for start in range(0, whole, capacity):
                    add([(doc, start, ids[4 * start:4 * (start + capacity)], total)])
                if whole < total:
                    rests.append((doc, whole, ids[4 * whole:], total))
                if len(rests) >= POOL:
                    flush()
            if rows:
                yield batch()
        flush()
        if rows:
            yield batch()

    ddl = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, ddl)
