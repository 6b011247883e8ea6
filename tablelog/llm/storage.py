"""Binary files on shared storage, written and read inside Spark tasks.

pyarrow reaches local and mounted folders, HDFS, S3 and GCS by their addresses.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@lru_cache(maxsize=8)
def _store(root: str) -> FileSystem:
    return FileSystem.from_uri(root)[0]


def _locate(path: str) -> tuple[FileSystem, str]:
    # Hadoop writes file:/folder where other libraries want file:///folder.
    path = re.sub(r"^file:/+", "file:///", path)
    root = re.match(r"^\w+://[^/]*/|^/", path)
    if not root:
        raise ValueError(f"not an absolute path: {path}")
    return _store(root[0]), FileSystem.from_uri(path)[1]


def create(path: str) -> NativeFile:
    """A new file for writing, with its folder."""
    store, inner = _locate(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    # By default the name's ending would choose a compression.
    return store.open_output_stream(inner, compression=None)


def open_at(path: str) -> NativeFile:
    """A file for reads from any position."""
    store, inner = _locate(path)
    return store.open_input_file(inner)
