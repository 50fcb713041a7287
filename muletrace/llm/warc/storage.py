"""Archive storage access for Python tasks, which use Arrow filesystems instead of Hadoop's."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from muletrace.sources.filesystem import get_fs_and_path


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` to a fully qualified URI as Spark does, so tasks and the manifest use the same location."""
    filesystem, hadoop_path = get_fs_and_path(spark, folder)
    return re.sub(
        r"^s3[an]:",
        "s3:",
        quote(filesystem.makeQualified(hadoop_path).toString(), safe=":/@"),
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and folder path for a URI from ``resolve_folder_uri``."""
    return FileSystem.from_uri(uri)


@contextmanager
def committed_file(filesystem: FileSystem, path: str) -> Iterator[NativeFile]:
    """Write to a temporary file unique to this attempt; rename it to ``path`` on success or delete it on failure."""
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
