"""Binary files that tasks write to, and read from, the shared folder.

A task writes each file under a name of its own and reports it as a row; only
files named by rows that Spark has committed count, so a task that is lost or
runs twice leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def open_new(folder: str, suffix: str):
    """``(path, stream)`` of a new file in ``folder``, named after the running task."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)


def open_old(path: str):
    """A file as a seekable stream."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
