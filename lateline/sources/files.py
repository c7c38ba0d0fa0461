"""Path utilities for any Hadoop-compatible file system.

Writes go to a hidden staging path and are then renamed into place, so readers never see partial output
and a failed write needs no cleanup. Like Spark's own streaming checkpoints, this requires a file system
with atomic rename. This module never deletes or overwrites data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lateline.schemas import Schema, to_ddl

# Bucket width at each directory level. In seconds, these are about 12 days, 3 hours and 2 minutes.
_BUCKET_WIDTHS = (10**6, 10**4, 10**2)


class Location:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        if not self.is_folder():
            return []
        statuses = self._files.listStatus(
            self._path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        # Fetch all paths in a single Py4J call. The separator is safe because paths have no empty segments.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("////")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("////") if path
        )

    def shelf(self, entry_id: int) -> Location:
        """Return the nested bucket directory for a numbered entry. Used for directories that grow without bound."""
        return self / "/".join(f"shelf_{entry_id // width}" for width in _BUCKET_WIDTHS)

    def shelves(self, depth: int = len(_BUCKET_WIDTHS)) -> Iterator[Location]:
        """Yield bucket directories in descending order. Finding the first takes one small listing per level."""
        if not depth:
            yield self
            return
        for name in sorted(
            self.names("shelf_*"), key=lambda name: -int(name.removeprefix("shelf_"))
        ):
            yield from (self / name).shelves(depth - 1)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._path).getFileCount()

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path, and rename it to this path if the block succeeds."""
        staging = (self.parent / "_staging").make_folder() / uuid.uuid4().hex
        yield staging
        if self.exists():
            raise FileExistsError(
                f"{self} was written by someone else; this attempt is kept in {staging}"
            )
        if not self._files.rename(staging._path, self._path):
            raise OSError(f"could not rename {staging} to {self}")

    def is_partitioned(self) -> bool:
        """Return True if there are Hive-style ``column=value`` subdirectories. Others are not treated as partitions."""
        return bool(self.names("*=*"))

    def read_rows(self, schema: Schema) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema))
        return reader.parquet(
            self.path, recursiveFileLookup=not self.is_partitioned()
        ).select(*schema)

    def write_rows(self, df: DataFrame) -> None:
        with self.staged() as staging:
            df.write.parquet(staging.path)

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, document: Any) -> None:
        with self.staged() as staging, closing(
            self._files.create(staging._path, False)
        ) as stream:
            stream.write(json.dumps(document, indent=2).encode())
