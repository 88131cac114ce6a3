"""Streaming I/O for binary files on shared storage, for use inside Spark tasks."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from os.path import abspath
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from runlens import filesystem

_BUFFER_BYTES = 1 << 20
_MAX_MODEL_BYTES = 64 << 20
_QUALIFIED_PATH_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file, which must be small enough to broadcast.

    A path without a scheme refers to the driver's local filesystem.
    """
    arrow_fs, fs_path = _resolve_arrow_path(
        path if _QUALIFIED_PATH_PATTERN.match(path) else f"file:{abspath(path)}"
    )
    with arrow_fs.open_input_file(fs_path) as file:
        if file.size() > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        return file.read()


def create_new_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path, failing if it already exists."""
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


def task_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current partition and stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    This keeps readers from seeing partial output if an executor is lost mid-write.
    """
    arrow_fs, fs_path = _resolve_arrow_path(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid4().hex}.draft")
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads."""
    arrow_fs, fs_path = _resolve_arrow_path(path)
    return arrow_fs.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_seekable(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, fs_path = _resolve_arrow_path(path)
    return arrow_fs.open_input_file(fs_path)


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, host, fs_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{host}{quote(fs_path)}")
