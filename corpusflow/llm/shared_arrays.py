"""Arrays that tasks write to the shared folder and other tasks map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _open(folder: str):
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` under ``name``. A repeated task replaces the file by an equal one."""
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    draft = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    store.move(draft, f"{root}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The values under ``name``, paged in as they are used.

    Files of a store that cannot be mapped are fetched into an unnamed local file first; the
    system frees it when the array is gone.
    """
    store, root = _open(folder)
    size = store.get_file_info(f"{root}/{name}").size
    if not size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", dtype, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(f"{root}/{name}") as source:
        while piece := source.read(1 << 24):
            local.write(piece)
        local.flush()
        os.fsync(local.fileno())
        return np.memmap(local, dtype, "r")
