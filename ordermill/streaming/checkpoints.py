"""Read a streaming query's progress from its checkpoint. The query does not need to be running."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ordermill.sources.filesystem import Folder

# The key in a file source's offset that holds the batch ID of its latest file listing.
FILE_OFFSET_KEY = "logOffset"


class Checkpoint:
    """A query's checkpoint directory. Sources are indexed in the order they appear in the query."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)

    def positions(self) -> dict[int, dict[str, Any]]:
        """Return each source's offset as of the last committed batch, ignoring any batch still in progress."""
        commit_files = (
            self._root.names("commits") if self._root.exists("commits") else []
        )
        if not (
            committed_batch_ids := [
                int(name) for name in commit_files if name.isdigit()
            ]
        ):
            return {}
        offset_lines = self._root.read_text(
            f"offsets/{max(committed_batch_ids)}"
        ).splitlines()[2:]
        return {
            source_index: json.loads(line)
            for source_index, line in enumerate(offset_lines)
            if line != "-"
        }

    def files(self, source_index: int, end_offset: int, after: int = -1) -> list[str]:
        """Return the files that a source discovered in the log offset range ``(after, end_offset]``."""
        entries = []
        for log_offset in range(end_offset, after, -1):
            path = f"sources/{source_index}/{log_offset}"
            # Spark periodically compacts the log into a file that also contains all earlier entries.
            is_compact = self._root.exists(f"{path}.compact")
            entries += map(
                json.loads,
                self._root.read_text(
                    f"{path}.compact" if is_compact else path
                ).splitlines()[1:],
            )
            if is_compact:
                break
        return [unquote(entry["path"]) for entry in entries if entry["batchId"] > after]
