"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import io
import uuid

import numpy as np
from pyarrow import fs


def new_file(folder: str, kind: str, ending: str = ".bin"):
    """Path and stream of a new file. Every attempt of a task writes files of its own, so a lost or
    repeated attempt leaves the files of the one that counts as they are."""
    store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    store.create_dir(path, recursive=True)
    name = f"{kind}-{uuid.uuid4().hex}{ending}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def read_array(uri: str, dtype: str) -> np.ndarray:
    """The file as an array: memory-mapped where the folder is mounted, else read from its store."""
    store, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def open_file(uri: str) -> io.BufferedReader:
    """The file's bytes as they are, as a buffered stream."""
    store, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    return io.BufferedReader(store.open_input_file(path), 1 << 20)
