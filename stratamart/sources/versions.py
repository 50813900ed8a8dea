"""A commit log for publishing data folders atomically.

A writer populates a new folder, then commits it by creating a marker file that points to it. The
marker is named only by the next version number, so only one concurrent writer can create it.
Readers only follow markers, so a failed write is never visible. No data is moved, overwritten or
deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum
from functools import lru_cache

from pyspark.sql import SparkSession

from stratamart.sources import files

NO_PROGRESS = -1

_DATA_PREFIX = "data-"
_VERSION_CACHE_SIZE = 256


class VersionKind(Enum):
    """The type of write that produced a version."""

    FULL = "full"  # full overwrite of the table
    APPEND = "append"  # appended rows
    UPSERT = "upsert"  # rows that replace those with the same key
    SQUASHED = (
        "squashed"  # all changes since the base snapshot, merged into one version
    )
    COMPACTED = "compacted"  # new base snapshot with all changes applied


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a version while this one is being written."""


@dataclass(frozen=True)
class Version:
    """A committed data folder. ``progress`` is the writer's input offset, such as a batch ID."""

    number: int
    kind: VersionKind
    progress: int
    folder: str
    base: int  # version number of the latest base snapshot (full or compacted), or 0
    load: int  # version number of the latest full overwrite, or 0


class VersionLog:
    """The log of committed versions under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._reached = 0
        self._version = lru_cache(_VERSION_CACHE_SIZE)(self._read_version)

    def versions(self, after: int = 0, until: int | None = None) -> list[Version]:
        """Return the versions in the range ``(after, until]`` (default: all), oldest first."""
        last = self.number if until is None else until
        return [self._version(number) for number in range(after + 1, last + 1)]

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if the log is empty."""
        number = self.number
        return self._version(number) if number else None

    @property
    def number(self) -> int:
        """The latest version number (1-based), or 0 if the log is empty."""
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        latest_known, step = self._reached, 1
        while step:
            if files.exists(self.spark, self._marker(latest_known + step)):
                latest_known += step
                step *= 2
            else:
                step //= 2
        self._reached = latest_known
        return latest_known

    @property
    def progress(self) -> int:
        """The last committed input offset. On a rerun, a writer skips input up to this offset."""
        latest = self.latest()
        return latest.progress if latest else NO_PROGRESS

    def in_use(self, number: int | None = None) -> tuple[list[Version], list[Version]]:
        """Return the base snapshot, if any, and the deltas forming a version (default: latest)."""
        number = self.number if number is None else number
        base = self._version(number).base if number else 0
        deltas = []
        for delta_number in range(number, base, -1):
            deltas.insert(0, self._version(delta_number))
            if deltas[0].kind is VersionKind.SQUASHED:
                break
        return [self._version(base)] if base else [], deltas

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned folders, which may be deleted while no job is running."""
        active_folders = {
            version.folder for versions in self.in_use() for version in versions
        }
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(_DATA_PREFIX)
        ]
        return [
            f"{self.path}/{name}"
            for name in names
            if f"{self.path}/{name}" not in active_folders
        ]

    @contextmanager
    def publishing(
        self, kind: VersionKind = VersionKind.FULL, progress: int | None = None
    ) -> Iterator[str]:
        """Yield a new folder path and commit it with ``progress`` if the block succeeds."""
        previous = self.latest() or Version(
            0, VersionKind.FULL, NO_PROGRESS, self.path, base=0, load=0
        )
        name = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        yield f"{self.path}/{name}"
        number = previous.number + 1
        marker = {
            "kind": kind.value,
            "progress": previous.progress if progress is None else progress,
            "folder": name,
            "base": (
                number
                if kind in (VersionKind.FULL, VersionKind.COMPACTED)
                else previous.base
            ),
            "load": number if kind is VersionKind.FULL else previous.load,
        }
        try:
            files.create_marker(self.spark, self._marker(number), json.dumps(marker))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed meanwhile; run the job again"
            ) from exc

    def _marker(self, number: int) -> str:
        return f"{self.path}/_log/{number:010d}"

    def _read_version(self, number: int) -> Version:
        marker = json.loads(files.read_marker(self.spark, self._marker(number)))
        marker |= {
            "kind": VersionKind(marker["kind"]),
            "folder": f"{self.path}/{marker['folder']}",
        }
        return Version(number, **marker)
