"""Text columns in Python tasks: bounded slices, appended columns, bounded samples.

Words are runs of characters other than space and ``\\x09``-``\\x0D``, which is
how ``bytes.split()`` cuts; ``bytes.lower()`` lower-cases A-Z only. Both are
used on the UTF-8 form of a text, so no other character is ever changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes handled at once by a Python task; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def column(name: str):
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def slices(batches: Iterator[pa.RecordBatch], text: int, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``slice_bytes`` of column ``text``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def annotate(
    df: DataFrame,
    setup: Callable[[], Callable[[pa.Array], list]],
    fields: str,
    keep: list[str] | None = None,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with columns that Python derives from its text column.

    ``setup()`` runs once per task and returns a function from an Arrow array
    of texts to one list or array per new column. ``keep`` names the input
    columns to return (default: all). A new column replaces an input column of
    the same name.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    new = T.StructType.fromDDL(fields)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*[column(c) for c in keep], *([] if text in keep else [column(text)]))
    at = source.columns.index(text)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = [*keep, *new.names]
    n_keep = len(keep)

    def run(batches):
        compute = setup()
        for part in slices(batches, at, slice_bytes):
            made = compute(part.column(at))
            arrays = [part.column(i) for i in range(n_keep)]
            arrays += [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    kept = [source.schema[c] for c in keep]
    return source.mapInArrow(run, T.StructType([*kept, *new.fields]))


def sample_filter(df: DataFrame, key: str, rows: int, salt: int = 0):
    """A condition true for about ``rows`` rows of ``df``, chosen by a hash of ``key``.

    The choice is the same on every run and does not depend on partitioning.
    """
    total = df.select(F.lit(1)).count()
    share = min(1.0, rows / total) if total else 1.0
    return F.pmod(F.xxhash64(column(key), F.lit(salt)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))


def crc_remainder(key: str, modulus: int):
    """crc32 of a column's text form, modulo ``modulus``: a stable split into folds."""
    return F.crc32(F.coalesce(column(key).cast("string"), F.lit("")).cast("binary")) % modulus
