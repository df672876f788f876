"""Files in a shared folder that tasks write and other tasks read or map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _locate(path: str):
    """The file system that holds ``path`` and the path in it; paths without a scheme are local."""
    if path.startswith("s3a:"):  # Hadoop's name for s3
        path = f"s3{path[3:]}"
    head, colon, rest = path.partition(":/")
    if not colon or "/" in head:
        return fs.LocalFileSystem(), path
    if head == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{head}://{rest.lstrip('/')}")


def write_file(path: str, data: bytes | memoryview) -> None:
    """Write a whole file in one step. A repeated task replaces it by an equal one."""
    store, place = _locate(path)
    folder, name = os.path.split(place)
    store.create_dir(folder, recursive=True)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(data)
    store.move(draft, place)


def map_array(path: str, dtype: str, shape: tuple[int, ...]) -> np.ndarray:
    """The array in a file, paged in as it is used; workers on one machine share the pages.

    A file that can't be mapped is first copied to an unnamed local one, which goes with the array.
    """
    store, place = _locate(path)
    if not np.prod(shape):
        return np.zeros(shape, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(place, dtype, "r", shape=shape)
    with tempfile.TemporaryFile() as local, store.open_input_stream(place) as source:
        while piece := source.read(1 << 24):
            local.write(piece)
        local.flush()
        return np.memmap(local, dtype, "r", shape=shape)
