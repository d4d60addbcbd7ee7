"""Sidecar metadata files that persist job state alongside a table."""

from __future__ import annotations

import json
import math
from contextlib import closing, suppress
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tidegauge.sources.files import get_filesystem_and_path


class _MetadataVersion(NamedTuple):
    version: int
    value: Any
    file: int


class MetadataFile:
    """A versioned JSON value stored in a table's directory and ignored by Spark's readers.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, table_dir: str, name: str) -> None:
        self._files = [
            get_filesystem_and_path(spark, f"{table_dir}/_{name}.{slot}.json")
            for slot in (0, 1)
        ]

    def read(self, before: float = math.inf) -> Any:
        """Return the latest value with a version less than ``before``, or None."""
        return self._newest(before).value

    def write(self, value: Any, version: int | None = None) -> None:
        """Write ``value`` as ``version`` (default: the next one), replacing any earlier attempt."""
        previous = self._newest(math.inf if version is None else version)
        payload = json.dumps(
            [previous.version + 1 if version is None else version, value]
        )
        fs, path = self._files[1 - previous.file]
        with closing(fs.create(path, True)) as stream:
            stream.write(payload.encode())

    def _newest(self, before: float) -> _MetadataVersion:
        entries = [_MetadataVersion(version=-1, value=None, file=1)]
        for slot, fs_and_path in enumerate(self._files):
            with suppress(json.JSONDecodeError):
                entries.append(
                    _MetadataVersion(*json.loads(_read_bytes(*fs_and_path)), slot)
                )
        candidates = (entry for entry in entries if entry.version < before)
        return max(candidates, key=lambda entry: entry.version)


def _read_bytes(fs: JavaObject, path: JavaObject) -> bytes:
    """Read a file, returning empty bytes if it is missing, truncated or fails its checksum."""
    if not fs.exists(path):
        return b""
    try:
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return b""
        raise
