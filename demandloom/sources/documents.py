"""Versioned JSON documents: metrics files, summaries, decisions and pointers to current data."""

import bisect
import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from demandloom.sources import files


@dataclass(frozen=True)
class DocumentLog:
    """An append-only log of ``000001.json``, ``000002.json``, ... where the last is current.

    Published documents are immutable, so readers always see a complete one and the log also
    serves as an audit trail. Versions must be contiguous, so never delete a document.
    """

    spark: SparkSession
    folder: str

    def count(self) -> int:
        """Count the documents, using binary search because streaming jobs publish many."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        versions = range(upper_bound)
        return (
            bisect.bisect_left(
                versions, True, lo=upper_bound // 2 + 1, key=self._is_missing
            )
            - 1
        )

    def read(self, version: int) -> Any:
        """Read the document with the given version."""
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/{_file_name(version)}")
        )

    def latest(self) -> Any:
        """Return the latest document, or None if the log is empty."""
        count = self.count()
        return self.read(count) if count else None

    def publish(self, document: Any, after: int | None = None) -> int:
        """Append ``document`` and return its version. Dates are serialised as ISO strings.

        Pass the base version as ``after`` for optimistic locking: fails if a newer version exists.
        """
        version = (self.count() if after is None else after) + 1
        text = json.dumps(document, indent=2, default=str)
        files.write_text_atomically(self.spark, self.folder, _file_name(version), text)
        return version

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self.spark, f"{self.folder}/{_file_name(version)}")


def _file_name(version: int) -> str:
    return f"{version:06d}.json"
