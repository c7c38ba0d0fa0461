"""Read input tables with fixed schemas and replace output tables atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from lateline.schemas import LINEAR_MODELS, MESSAGES, TABLES, Schema
from lateline.sources.files import Location

_ROW_GROUP_BYTES = 128 * 2**20


class VersionedTable:
    """A directory of numbered versions, where the latest version holds the table's current contents.

    New versions are committed atomically and do not affect readers of the previous version. Long-running
    jobs group versions into bucket directories, so that finding the latest stays fast as they accumulate.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def versions(self) -> list[int]:
        return [
            int(name.removeprefix("version-"))
            for name in self.folder.names("version-*")
        ]

    def version(self, version_number: int) -> Location:
        return self.folder / f"version-{version_number:012d}"

    def shelved_version(self, version_number: int) -> Location:
        return VersionedTable(self.folder.shelf(version_number)).version(version_number)

    def newest(self) -> Location | None:
        for table in map(VersionedTable, chain(self.folder.shelves(), [self.folder])):
            if versions := table.versions():
                return table.version(max(versions))
        return None

    @contextmanager
    def next_version(self) -> Iterator[Location]:
        """Yield a staging directory, and commit it as the latest version if the block succeeds."""
        with self.version(max(self.versions(), default=0) + 1).staged() as staging:
            yield staging

    def replace(self, rows: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write ``rows`` as a new version and return a DataFrame that reads it back.

        If ``split_by`` is set, the output is partitioned by that column in the same pass.
        """
        with self.next_version() as staging:
            rows.write.parquet(staging.path, partitionBy=split_by)
        return self.read(dict(rows.dtypes))

    def read(self, schema: Schema) -> DataFrame:
        latest_version = self.newest()
        if latest_version is None:
            raise FileNotFoundError(f"{self.folder} holds no version")
        return latest_version.read_rows(schema)


def resolve_latest_version(location: Location) -> Location:
    """Resolve ``location`` to its latest version if it is a `VersionedTable`, so jobs can read each other's output."""
    if not location.exists():
        raise FileNotFoundError(f"there is no table at {location}")
    return VersionedTable(location).newest() or location


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return resolve_latest_version(
        Location(spark, table_path(data_dir, table_name))
    ).read_rows(TABLES[table_name])


def read_messages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of raw messages, repartitioning it for parsing if needed."""
    location = resolve_latest_version(Location(spark, table_path(data_dir, table_name)))
    return repartition_messages(location.read_rows(MESSAGES), location)


def read_linear_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a linear model table: an input table, a saved fit, or learning job output."""
    return resolve_latest_version(Location(spark, path)).read_rows(LINEAR_MODELS)


def repartition_messages(messages_df: DataFrame, location: Location) -> DataFrame:
    """Repartition messages across all cores if there are too few Parquet row groups for full parallelism.

    Parsing a message costs far more than shuffling it. Large tables are returned unchanged.
    """
    n_cores = location.spark.sparkContext.defaultParallelism
    if (
        location.size() >= n_cores * _ROW_GROUP_BYTES
        or location.file_count() >= n_cores
    ):
        return messages_df
    return messages_df.repartition(n_cores, "message_id")
