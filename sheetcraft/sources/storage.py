"""Files written by tasks and by the planning process, on any shared store.

Spark's own writers handle every store Spark knows; the few files this
library writes directly (CSV parts in other charsets, workbooks, table-set
catalogues) go through ``pyarrow.fs`` so the same code writes to a local
or mounted folder, HDFS or an object store.  Each file is written under a
hidden temporary name and then moved to its final name, so a retried task
replaces its own output instead of leaving a half-written file.
"""

from __future__ import annotations

import codecs
import os
import sys
import uuid

from pyarrow import fs as pafs
from pyspark import cloudpickle

# Tasks call these functions; they travel to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve(path: str):
    """(filesystem, path within it) for a local path, ``file:`` URI or store URI."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), os.path.abspath(local)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def make_dirs(path: str) -> None:
    filesystem, inner = resolve(path)
    filesystem.create_dir(inner, recursive=True)


def new_dir(path: str) -> None:
    """Make a folder for output, which must not hold files yet: parts of an
    earlier write would be read back among the new ones."""
    make_dirs(path)
    filesystem, inner = resolve(path)
    if any(not f.base_name.startswith((".", "_")) for f in filesystem.get_file_info(pafs.FileSelector(inner))):
        raise FileExistsError(f"{path} already holds files; write to a new folder")


def exists(path: str) -> bool:
    filesystem, inner = resolve(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def folders(path: str) -> list[str]:
    """Names of the folders in a folder, sorted; none if it does not exist."""
    filesystem, inner = resolve(path)
    found = filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
    return sorted(f.base_name for f in found if f.type == pafs.FileType.Directory)


def takes_blocks(path: str) -> bool:
    """Whether tasks can write one file together, each at its own places."""
    return isinstance(resolve(path)[0], pafs.LocalFileSystem)


def write_blocks(path: str, blocks) -> None:
    """Write each ``(place, data)`` into a file that other tasks may be writing too."""
    # Never truncated: a repeated task writes the same bytes to the same places.
    with open(os.open(resolve(path)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
        for place, data in blocks:
            file.seek(place)
            file.write(data)


def rename(path: str, new_path: str) -> None:
    filesystem, inner = resolve(path)
    filesystem.move(inner, resolve(new_path)[1])


BUFFER_BYTES = 1 << 20


class AtomicFile:
    """A binary output file that appears under its final name only on close.

    Writes are gathered into 1 MB blocks before they reach the store.
    """

    def __init__(self, final_path: str):
        self.filesystem, self.final = resolve(final_path)
        folder, name = os.path.split(self.final)
        self.tmp = f"{folder}/.{name}.{uuid.uuid4().hex[:8]}.tmp"
        self.stream = self.filesystem.open_output_stream(self.tmp)
        self.pending = bytearray()
        self.written = 0

    def write(self, data: bytes) -> int:
        self.pending += data
        self.written += len(data)
        if len(self.pending) >= BUFFER_BYTES:
            self.stream.write(bytes(self.pending))
            self.pending.clear()
        return len(data)

    def flush(self) -> None:
        if self.pending:
            self.stream.write(bytes(self.pending))
            self.pending.clear()
        self.stream.flush()

    def writable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return False

    def tell(self) -> int:
        return self.written

    def close(self) -> None:
        self.flush()
        self.stream.close()
        self.filesystem.move(self.tmp, self.final)


class TextFile:
    """Text written through an incremental encoder into an :class:`AtomicFile`,
    so a byte-order mark (``utf-16``, ``utf-8-sig``) is written exactly once,
    at the start."""

    def __init__(self, path: str, encoding: str, errors: str = "strict"):
        self.file = AtomicFile(path)
        self.encoder = codecs.getincrementalencoder(encoding)(errors)

    def write(self, text: str) -> None:
        self.file.write(self.encoder.encode(text))

    def close(self) -> None:
        self.file.write(self.encoder.encode("", final=True))
        self.file.close()
