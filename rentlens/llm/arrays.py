"""Numpy arrays as files on the shared folder, mapped into memory where they are read."""

from __future__ import annotations

import io
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and "://" not in path else path)


def save(path: str, array: np.ndarray) -> None:
    """Write ``array`` to ``path``; a repeated task replaces the file by an equal one at once."""
    system, where = _open(path)
    system.create_dir(os.path.dirname(where), recursive=True)
    buffer = io.BytesIO()
    np.save(buffer, array)
    part = f"{where}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(buffer.getbuffer())
    system.move(part, where)


def load(path: str) -> np.ndarray:
    """The array at ``path``, mapped into memory until it is no longer used.

    Files of remote stores are copied for it; the copy has no name and goes with the mapping.
    """
    system, where = _open(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(where, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, system.open_input_stream(where) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")
