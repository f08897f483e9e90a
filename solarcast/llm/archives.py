"""Converting legacy ARC web archives to WARC files.

An ARC archive starts with a block that names its version; every record has
one header line, whose fields depend on the version, and as many bytes as that
line declares. Each record becomes a WARC record with an identifier derived
from its archive and place, the same time in WARC's notation, a matching type
and a payload digest. Of records with equal payloads one keeps the payload;
the others become revisits that refer to it.

Odd input: archives may share a key or have none, and may be repeated; a NULL or empty archive has no record; bytes after the last whole
record are ignored; records that are not HTTP become ``resource`` records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.llm.shared_files import read_file, write_file
from solarcast.plans.run import Run

# Payloads below this many bytes are always kept: a revisit would save nothing.
MIN_REVISIT = 1000
# A WARC file is closed when it holds this many bytes.
FILE_BYTES = 64 << 20

# Places of date, type and declared length among a header line's fields after the URL, by version.
FIELDS = {1: {"ip": 0, "date": 1, "mime": 2, "length": 3}, 2: {"ip": 0, "date": 1, "mime": 2, "length": 8}}


def arc_records(data: bytes | None) -> Iterator[dict]:
    """The records of one ARC archive: url, ip, date, mime and block."""
    at, version, data = 0, None, data or b""
    while at < len(data):
        stop = data.find(b"\n", at)
        if stop < 0:
            return
        line = data[at:stop].decode("utf-8", "replace").rstrip("\r")  # a line without a URL starts with a space
        if not line.strip():
            at = stop + 1
            continue
        if version is None:
            # The version block: its header line always has the first version's fields.
            length = int(line.rsplit(" ", 1)[1])
            version = int(data[stop + 1:stop + 2])
            at = stop + 1 + length
            continue
        places = FIELDS[version]
        parts = line.rsplit(" ", max(places.values()) + 1)
        length = int(parts[1 + places["length"]])
        block = data[stop + 1:stop + 1 + length]
        if len(block) < length:
            return
        yield {"url": parts[0], **{k: parts[1 + places[k]] for k in ("ip", "date", "mime")}, "block": block}
        at = stop + 1 + length


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header of a block (None when it is not HTTP) and the payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, mark, payload = block.partition(b"\r\n\r\n")
    return head + mark, payload


def record_id(key: int | None, digest: str, copy: int, n: int) -> str:
    """The identifier of record ``n`` in an archive; equal archives under one key differ in ``copy``."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{key}/{digest}/{copy}/{n}')}"


def warc_record(record: dict, key: int | None, own_id: str, refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to``, another record's identifier, a revisit without the payload."""
    head, payload = split_http(record["block"])
    kind = "revisit" if refers_to else "resource" if head is None else "response"
    d = record["date"].ljust(14, "0")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{own_id}>",
        "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": record["url"],
        "WARC-IP-Address": record["ip"],
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": record["mime"] if head is None else "application/http; msgtype=response",
        # Extension fields: where the record came from, and its full payload's size.
        **({} if key is None else {"X-Source-Archive": str(key)}),
        "X-Payload-Length": str(len(payload)),
    }
    body = record["block"]
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        body = head or b""
    fields["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and body of each record of a WARC file (gzip members)."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as source:
        while line := source.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := source.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            yield fields, source.read(int(fields["Content-Length"]))


def convert(arcs: DataFrame, run: Run) -> DataFrame:
    """Write the archives in ``arcs`` (``key`` long, ``arc`` binary) as WARC files; returns their ``path``.

    An archive is known by its key and content. Of equal archives under one key
    only the first can keep a payload that occurs more than once.
    """
    arcs = arcs.select(F.struct("key", F.md5("arc").alias("md5")).alias("id"), "arc")
    id_type = pa.struct([("key", pa.int64()), ("md5", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, arc in zip(batch.column(0).to_pylist(), batch.column(1)):
                for n, record in enumerate(arc_records(arc.as_py())):
                    payload = split_http(record["block"])[1]
                    if len(payload) >= MIN_REVISIT:
                        rows.append((own, n, hashlib.sha1(payload).digest()))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (id_type, pa.int32(), pa.binary()))], ["id", "n", "digest"])

    seen = run.save(arcs.mapInArrow(digests, "id struct<key: long, md5: string>, n int, digest binary"), "digests")
    place = F.struct("id.key", "id.md5", "n")
    kept = seen.groupBy("digest").agg(F.max(place).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = seen.join(kept, "digest").groupBy("id").agg(
        F.map_from_entries(F.collect_set(F.struct("n", "kept"))).alias("revisits")
    )
    folder = run.table_path("warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{number:06d}.warc.gz"
            write_file(path, b"".join(held))
            return pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

        for batch in batches:
            for own, copy, arc, again in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), batch.column(3).to_pylist()):
                again = {n: record_id(to["key"], to["md5"], 1, to["n"]) for n, to in again or ()}
                for n, record in enumerate(arc_records(arc.as_py())):
                    own_id = record_id(own["key"], own["md5"], copy, n)
                    refers_to = again.get(n) if again.get(n) != own_id else None
                    held.append(gzip.compress(warc_record(record, own["key"], own_id, refers_to), 1, mtime=0))
                    size += len(held[-1])
                    if size >= FILE_BYTES:
                        yield close()
                        number, held, size = number + 1, [], 0
        if held:
            yield close()

    # A merge join at every size: its memory does not depend on how many pages repeat.
    copy = F.row_number().over(Window.partitionBy("id").orderBy("id")).alias("copy")
    joined = arcs.select("id", copy, "arc").join(revisits.hint("merge"), "id", "left")
    return run.save(joined.mapInArrow(write, "path string"), "files")


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC files: identifiers, type, payload size and digest (hex), and what they revisit.

    The digest of a stored payload is computed anew and must equal the one in its header.
    """
    names = ["record_id", "source", "record_type", "url", "payload_bytes", "payload_digest", "refers_to_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            for fields, body in warc_records(read_file(path)):
                digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                if fields["WARC-Type"] != "revisit" and hashlib.sha1(split_http(body)[1]).hexdigest() != digest:
                    raise ValueError(f"{path}: damaged payload in {fields['WARC-Record-ID']}")
                key = fields.get("X-Source-Archive")
                rows.append((fields["WARC-Record-ID"], key and int(key), fields["WARC-Type"], fields["WARC-Target-URI"],
                             int(fields["X-Payload-Length"]), digest, fields.get("WARC-Refers-To")))
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ddl = "record_id string, source long, record_type string, url string, payload_bytes long, payload_digest string, refers_to_id string"
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, ddl)
