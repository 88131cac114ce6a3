"""Versioned table directories. Each rewrite creates a new generation, committed by a marker file."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from runlens import filesystem

# Generation directories created by this process. Cleanup never deletes any others.
_WRITTEN_BY_THIS_PROCESS: set[str] = set()


@dataclass(frozen=True)
class TableGenerations:
    """Generation directories of ``table`` under ``parent``. The first uses the bare table name."""

    spark: SparkSession
    parent: str
    table: str

    def adopted(self) -> list[str]:
        """List the committed generation directories, with the current one last."""
        markers = filesystem.list_files(self.spark, self._markers, f"{self.table}.*")
        names = [self.table, *(marker.path.rpartition("/")[2] for marker in markers)]
        return [f"{self.parent}/{name}" for name in names]

    def propose(self) -> str:
        """Allocate a unique path for the next generation."""
        path = f"{self.parent}/{self.table}.{len(self.adopted()):08d}-{uuid4().hex}"
        _WRITTEN_BY_THIS_PROCESS.add(path)
        return path

    def adopt(self, path: str) -> None:
        """Commit a path returned by :meth:`propose` as the current generation."""
        filesystem.touch(self.spark, f"{self._markers}/{path.rpartition('/')[2]}")

    def free_replaced(self) -> list[str]:
        """Delete the superseded generations that this process wrote, and list those that remain."""
        superseded = self.adopted()[:-1]
        for path in [
            owned for owned in _WRITTEN_BY_THIS_PROCESS.copy() if owned in superseded
        ]:
            fs, hadoop_path = filesystem.resolve_path(self.spark, path)
            fs.delete(hadoop_path, True)
            _WRITTEN_BY_THIS_PROCESS.discard(path)
        return [path for path in superseded if filesystem.exists(self.spark, path)]

    @property
    def _markers(self) -> str:
        return f"{self.parent}/_generations"
