"""Parquet tables with idempotent append, upsert and reload operations."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, struct

from lateline.operators.joins import join_lookup
from lateline.schemas import QUARANTINE, Schema, to_ddl
from lateline.sources.files import Location
from lateline.sources.tables import VersionedTable
from lateline.sources.workspace import materialise


class Span(NamedTuple):
    """An inclusive range of batch or micro-batch IDs."""

    first: int
    last: int

    @property
    def folder_name(self) -> str:
        return f"span_{self.first}_{self.last}"

    @classmethod
    def all_in(cls, folder: Location) -> list["Span"]:
        return sorted(
            cls(*map(int, name.split("_")[1:])) for name in folder.names("span_*")
        )


def _read_folders(parent: Location, names: Iterable[str], schema: Schema) -> DataFrame:
    return parent.spark.read.schema(to_ddl(schema)).parquet(
        *[f"{parent}/{name}" for name in names]
    )


class Correction(NamedTuple):
    """Previously written batches whose rows are being replaced in full."""

    batch_ids: DataFrame


class AppendTable:
    """An append-only table with one directory per span, grouped into buckets. Appending an existing span is a no-op.

    Corrections are stored separately in ``_corrections``, and `read` substitutes them for the batches' original rows.
    """

    def __init__(self, folder: Location, schema: Schema):
        self.folder = folder.make_folder()
        self.schema = schema
        self._corrections = ReloadableTables(folder / "_corrections", {"rows": schema})

    def has(self, span: Span) -> bool:
        return self._place(span).exists()

    def append(self, df: DataFrame, span: Span | Correction) -> None:
        if isinstance(span, Correction):
            self._corrections.load(span.batch_ids, {"rows": df})
        elif not self.has(span):
            self._place(span).write_rows(df.select(*self.schema))

    def read(self, span: Span | None = None) -> DataFrame:
        """Read the whole table with corrections applied, or a single span as originally written."""
        df = (self._place(span) if span else self.folder).read_rows(self.schema)
        if span or self._corrections.is_empty():
            return df
        unchanged_df = join_lookup(
            df, self._corrections.batch_ids(), ["batch_id"], "left_anti"
        )
        return self._corrections.read("rows").unionByName(unchanged_df)

    def newest_spans(self) -> Iterator[Span]:
        """Iterate over spans from newest to oldest, listing directories lazily."""
        return (
            span
            for bucket in self.folder.shelves()
            for span in reversed(Span.all_in(bucket))
        )

    def _place(self, span: Span) -> Location:
        return self.folder.shelf(span.first) / span.folder_name


class Quarantine(AppendTable):
    """An `AppendTable` of rejected messages. No directory is written for an empty span."""

    def __init__(self, folder: Location):
        super().__init__(folder, QUARANTINE)

    def append(self, df: DataFrame, span: Span | Correction) -> None:
        if not df.isEmpty():
            super().append(df, span)


class UpsertTable:
    """A table with one row per key, into which a stream upserts each micro-batch.

    ``combine`` reduces rows in the table's schema to one per key, and must be associative and commutative.
    A merge inserts new keys and updates existing ones by combining the changes with the most recent spans
    and writing the result. Older, larger spans are compacted only once the newer spans match them in total
    size, and the remaining spans are merged on read. The cost of a merge therefore scales with the size of
    the changes rather than the size of the table, and keys of any age can be updated.
    """

    def __init__(
        self,
        folder: Location,
        schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
        always_rewrite_bytes: int = 8 * 2**20,
    ):
        self.folder = folder.make_folder()
        self.schema = schema
        self._combine = combine
        self._always_rewrite_bytes = always_rewrite_bytes
        self._sizes: dict[Span, int] | None = None

    def merge(self, changes_df: DataFrame, epoch_id: int) -> None:
        """Upsert the changes from micro-batch ``epoch_id``, unless they have already been applied."""
        if self._sizes is None:
            self._sizes = {
                span: (self.folder / span.folder_name).size()
                for span in self.live_spans()
            }
        if any(span.last >= epoch_id for span in self._sizes):
            return
        spans_to_compact = self._due_for_rewrite(self._sizes)
        df = changes_df.select(*self.schema)
        if spans_to_compact:
            df = df.unionByName(self._read_spans(spans_to_compact))
        merged_span = Span(
            spans_to_compact[0].first if spans_to_compact else epoch_id, epoch_id
        )
        target = self.folder / merged_span.folder_name
        target.write_rows(self._combine(df).select(*self.schema))
        self._sizes = {
            span: size
            for span, size in self._sizes.items()
            if span not in spans_to_compact
        }
        self._sizes[merged_span] = target.size()

    def read(self) -> DataFrame:
        spans = self.live_spans()
        df = self._read_spans(spans)
        return self._combine(df).select(*self.schema) if len(spans) > 1 else df

    def live_spans(self) -> list[Span]:
        """Return the spans that have not been superseded, oldest first."""
        active_spans: list[Span] = []
        for span in sorted(
            Span.all_in(self.folder), key=lambda span: span.last, reverse=True
        ):
            if not active_spans or span.last < active_spans[-1].first:
                active_spans.append(span)
        return active_spans[::-1]

    def superseded(self) -> list[Location]:
        """Return the directories superseded by compaction. They can be removed once no reader is using them."""
        superseded_spans = set(Span.all_in(self.folder)) - set(self.live_spans())
        return [self.folder / span.folder_name for span in sorted(superseded_spans)]

    def _due_for_rewrite(self, sizes: Mapping[Span, int]) -> list[Span]:
        spans = sorted(sizes)
        for index, span in enumerate(spans):
            newer_bytes = sum(sizes[newer_span] for newer_span in spans[index + 1 :])
            if sizes[span] <= max(self._always_rewrite_bytes, newer_bytes):
                return spans[index:]
        return []

    def _read_spans(self, spans: Iterable[Span]) -> DataFrame:
        return _read_folders(
            self.folder, [span.folder_name for span in spans], self.schema
        )


class ReloadableTables:
    """A group of tables that are loaded together, with last-write-wins semantics per batch.

    An archive has too many batches for one directory each. Instead, each load is one directory with a manifest
    of its batch IDs, so a batch is replaced even if the new load has no rows for it in one of the tables. Rows
    with a null ``batch_id`` are treated as a single batch.
    """

    _BATCHES = "batches"

    def __init__(self, folder: Location, schemas: Mapping[str, Schema]):
        self._loads = VersionedTable(folder)
        self._schemas = {**schemas, self._BATCHES: {"batch_id": "bigint"}}

    def load(self, batch_ids_df: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the batches listed in ``batch_ids_df`` in every table."""
        with self._loads.next_version() as staging:
            for table_name, df in {
                **tables,
                self._BATCHES: batch_ids_df.distinct(),
            }.items():
                df.select(*self._schemas[table_name]).write.parquet(
                    (staging / table_name).path
                )

    def is_empty(self) -> bool:
        return not self._loads.versions()

    def batch_ids(self) -> DataFrame:
        return self._last_loads().select("batch_id")

    def read(self, table_name: str) -> DataFrame:
        versions = self._loads.versions()
        if len(versions) <= 1:
            return self._read_loads(versions, table_name).drop("load")
        last_loads = materialise(self._last_loads())
        df = self._read_loads(_load_numbers(last_loads), table_name)
        # Wrap the join key in a struct so that null batch IDs compare equal.
        key = struct("batch_id", "load").alias("key")
        current_df = join_lookup(
            df.select("*", key),
            last_loads.select(key),
            ["key"],
            "left_semi",
            last_loads.count(),
        )
        return current_df.drop("key", "load")

    def superseded(self) -> list[Location]:
        """Return the loads whose batches have all been reloaded. They can be removed once no reader is using them."""
        superseded_versions = set(self._loads.versions()) - set(
            _load_numbers(self._last_loads())
        )
        return [self._loads.version(version) for version in sorted(superseded_versions)]

    def _last_loads(self) -> DataFrame:
        batches_df = self._read_loads(self._loads.versions(), self._BATCHES)
        return batches_df.groupBy("batch_id").agg(F.max("load").alias("load"))

    def _read_loads(self, versions: Iterable[int], table_name: str) -> DataFrame:
        folders = [
            f"{self._loads.version(version).name}/{table_name}" for version in versions
        ]
        version = regexp_extract(
            "_metadata.file_path", r"-(\d+)/[^/]+/[^/]+\z", 1
        ).cast("bigint")
        return _read_folders(
            self._loads.folder, folders, self._schemas[table_name]
        ).withColumn("load", version)


def _load_numbers(last_loads: DataFrame) -> list[int]:
    return [row.load for row in last_loads.select("load").distinct().collect()]
