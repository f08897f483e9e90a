"""Files that tasks write to and read from the shared folder, on any file system Arrow knows."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_file(path: str, data: bytes) -> None:
    """Write a whole file under a name of its own, then move it into place.

    A repeated or stopped task so never leaves half a file under ``path``.
    """
    store, name = _open(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as out:
        out.write(data)
    store.move(part, name)


def read_file(path: str) -> bytes:
    store, name = _open(path)
    with store.open_input_stream(name, compression=None) as source:
        return source.read()
