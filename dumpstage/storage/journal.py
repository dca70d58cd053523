"""Commit log that atomically records which directories make up a table.

Spark's overwrite modes delete a table before writing it, so a failed job loses the existing data.
Instead, each commit writes new directories and then a small versioned JSON file that lists them.
Readers use the highest version and never see a partial commit.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import deque

from pyspark.sql import SparkSession

from dumpstage.errors import ConcurrentModificationError
from dumpstage.storage.paths import locate, list_folder

# Each writer retains this many of its own state files, for readers that just listed the directory.
MAX_RETAINED_STATES = 20

_LOCAL = "file:"


class Journal:
    """Versioned state files in one directory, with optimistic concurrency control.

    If two writers commit on top of the same version, one of them fails.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._written: deque[str] = deque()

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its state, or ``(0, {})`` before the first commit."""
        version = self._latest_number()
        if not version:
            return 0, {}
        file_system, path = locate(f"{self._folder}/{version:012d}.json")
        with file_system.open_input_stream(path) as stream:
            return version, json.loads(stream.read())

    def commit(self, after: int, state: dict) -> None:
        """Commit ``state`` as version ``after + 1``. Raises if another writer committed first."""
        file_system, folder = locate(self._folder)
        file_system.create_dir(folder)
        temp_name = f"draft-{uuid.uuid4().hex}"
        final_name = f"{after + 1:012d}.json"
        with file_system.open_output_stream(f"{folder}/{temp_name}") as stream:
            stream.write(json.dumps(state, indent=1).encode())
        if self._latest_number() != after or not self._rename_unless_taken(
            temp_name, final_name
        ):
            file_system.delete_file(f"{folder}/{temp_name}")
            raise ConcurrentModificationError(
                f"{self._folder} was changed by another writer"
            )
        self._written.append(f"{folder}/{final_name}")
        if len(self._written) > MAX_RETAINED_STATES:
            file_system.delete_file(self._written.popleft())

    def _rename_unless_taken(self, temp_name: str, final_name: str) -> bool:
        """Rename a file without overwriting, and return whether it succeeded.

        A local hard link and an HDFS rename both fail atomically if the destination exists.
        """
        if self._folder.startswith(_LOCAL):
            folder = locate(self._folder)[1]
            try:
                os.link(f"{folder}/{temp_name}", f"{folder}/{final_name}")
            except FileExistsError:
                return False
            os.unlink(f"{folder}/{temp_name}")
            return True
        spark = SparkSession.active()
        source, target = (
            spark._jvm.org.apache.hadoop.fs.Path(self._folder, name)
            for name in (temp_name, final_name)
        )
        return source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(
            source, target
        )

    def _latest_number(self) -> int:
        matches = (
            re.fullmatch(r"(\d{12})\.json", name) for name in list_folder(self._folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)
