"""Binary files in the shared folder, read and written inside tasks.

The folder may be any that ``pyarrow.fs`` opens from a URI: a mounted path,
HDFS, S3 or Google Cloud Storage.  Tasks write each attempt under its own name
and report the name with their rows, so files of failed attempts are never
read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def make_folder(path: str) -> str:
    system, inner = located(path)
    system.create_dir(inner, recursive=True)
    return path


def attempt_file(folder: str, suffix: str) -> str:
    """A new name for what the running task writes."""
    return f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"


def open_to_write(path: str):
    system, inner = located(path)
    return system.open_output_stream(inner, compression=None)


def open_to_read(path: str):
    system, inner = located(path)
    return system.open_input_file(inner)
