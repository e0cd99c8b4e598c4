"""A commit log stored as a directory of numbered JSON files, each written atomically."""

import json
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

from martwright.storage.files import FileSystem


class CommitLog:
    """A log of immutable entries, versioned consecutively from 1. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._last_seen = 0
        self._first_line = lru_cache(maxsize=2)(self._files.first_line)

    def length(self) -> int:
        """Return the latest version, using exponential search to avoid a full directory listing."""
        version, step = self._last_seen, 1
        while self._has(version + step):
            version, step = version + step, step * 2
        while step := step // 2:
            if self._has(version + step):
                version += step
        self._last_seen = version
        return version

    def read(self, version: int) -> dict:
        _, text = self._first_line(self._entry(version))
        return json.loads(text)

    def latest(self) -> dict | None:
        latest_version = self.length()
        return self.read(latest_version) if latest_version else None

    def write(self, version: int, entry: dict) -> None:
        """Commit `entry` as `version`. Raises FileExistsError if that version already exists."""
        temp_path = f"{self._folder}/draft-{uuid4().hex}"
        self._files.create_text(temp_path, json.dumps(entry))
        self._files.move(temp_path, self._entry(version))
        self._last_seen = version

    def append(self, entry: dict) -> None:
        self.write(self.length() + 1, entry)

    def _has(self, version: int) -> bool:
        return self._files.exists(self._entry(version))

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
