"""Binary files in the shared folder, written and read by tasks.

Spark's own writers make Parquet or text. Formats of their own go through Arrow's file
systems, which reach local and mounted folders, S3, GCS and HDFS. Each attempt of a task
writes files with new names and returns them as rows; only rows of attempts that Spark
accepts are kept, so a file that a lost executor left half written is never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs


def locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path for a location as Spark names it."""
    uri = re.sub(r"^file:/*", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def create(folder: str, suffix: str):
    """A new file in ``folder``: its location and a stream to write."""
    location = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = locate(location)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return location, system.open_output_stream(path, compression=None)


def read_stream(location: str):
    """A stream that reads a file from its start."""
    system, path = locate(location)
    return system.open_input_stream(path, compression=None, buffer_size=1 << 20)


def read_at(location: str):
    """A file open for reads at any place."""
    system, path = locate(location)
    return system.open_input_file(path)
