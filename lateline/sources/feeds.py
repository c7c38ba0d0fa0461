"""Input sources for streaming jobs.

Rows from a stored feed already have a ``batch_id``. For a live feed, ``batch_id`` is the time at which the message
arrived on the topic, in epoch seconds.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, unix_seconds, xxhash64

from lateline.schemas import MESSAGES, TABLES, Schema, to_ddl
from lateline.sources.files import Location
from lateline.sources.stores import Span
from lateline.sources.tables import (
    resolve_latest_version,
    repartition_messages,
    table_path,
)

# By default Spark ignores files a week older than the newest one. Raise the limit to pick up late-arriving files.
_FILE_OPTIONS = {"maxFileAge": "36500d"}
_OFFSET_BITS = 48
# Per-trigger rate limits for live jobs, so that a backlog is spread over several micro-batches.
LIVE_FILES_PER_TRIGGER = 1_000
LIVE_MESSAGES_PER_TRIGGER = 10_000_000


class Feed(ABC):
    """Base class for streaming input sources."""

    @abstractmethod
    def stream(self, spark: SparkSession, state_dir: Location) -> DataFrame:
        """Return the feed as a streaming DataFrame. ``state_dir`` persists across restarts."""


@dataclass(frozen=True)
class StoredFeed(Feed):
    """A Parquet file or directory, streamed from the beginning. Rows may be unordered, and files may be added.

    Set ``whole_batches`` if the writer appends complete batches atomically and in order, as the refine job
    does. Each trigger then reads all available files, and no batch has to wait for the next one to start.
    """

    path: str
    schema: Schema = field(default_factory=lambda: MESSAGES)
    files_per_trigger: int | None = None
    bytes_per_trigger: int = 256 * 2**30
    whole_batches: bool = False

    @classmethod
    def of_table(cls, data_dir: str, table_name: str) -> "StoredFeed":
        return cls(table_path(data_dir, table_name), TABLES[table_name])

    def stream(self, spark: SparkSession, state_dir: Location) -> DataFrame:
        location = resolve_latest_version(Location(spark, self.path))
        self._require_same_version(location, state_dir / "source.json")
        reader = spark.readStream.schema(to_ddl(self.schema)).options(
            **_FILE_OPTIONS, **self._rate_limit()
        )
        # The file source requires a directory or a glob, so pass a single file as a glob matching its name.
        path = (
            location.path
            if location.is_folder()
            else f"{location.parent}/{{{location.name}}}"
        )
        df = reader.parquet(
            path, recursiveFileLookup=not location.is_partitioned()
        ).select(*self.schema)
        return repartition_messages(df, location) if self.schema == MESSAGES else df

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Read the feed's current contents as a static DataFrame."""
        return resolve_latest_version(Location(spark, self.path)).read_rows(self.schema)

    def largest_file(self, spark: SparkSession) -> int:
        """Return the size in bytes of the feed's largest file. A trigger always reads at least one whole file."""
        path = resolve_latest_version(Location(spark, self.path)).path
        files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        return files_df.agg(F.max("length")).first()[0] or 0

    def _require_same_version(self, location: Location, version_file: Location) -> None:
        """Fail if the table version changed, since the stream would treat the new version's files as extra rows."""
        if not version_file.exists():
            version_file.write_json(location.name)
        elif version_file.read_json() != location.name:
            raise ValueError(
                f"the checkpoint is for {version_file.read_json()}, but {self.path} is now {location.name}"
            )

    def _rate_limit(self) -> dict[str, int]:
        if self.whole_batches:
            return {}
        if self.files_per_trigger:
            return {"maxFilesPerTrigger": self.files_per_trigger}
        return {"maxBytesPerTrigger": self.bytes_per_trigger}


@dataclass(frozen=True)
class LiveFolder(Feed):
    """A directory used as a topic. A message's arrival time is its file's modification time, in seconds.

    Files contain Parquet messages or, with ``file_format="text"``, one payload per line, whose ID is a hash of
    the file path and the line. Only files that exist when the job first starts are skipped; later files are read
    regardless of modification time. After a restart the job catches up on everything it missed.
    """

    path: str
    file_format: str = "parquet"
    files_per_trigger: int = LIVE_FILES_PER_TRIGGER

    def stream(self, spark: SparkSession, state_dir: Location) -> DataFrame:
        skipped_files_df = self._files_at_first_start(spark, state_dir)
        reader = spark.readStream.options(
            **_FILE_OPTIONS,
            recursiveFileLookup="true",
            maxFilesPerTrigger=self.files_per_trigger,
        )
        if self.file_format == "text":
            raw_df = reader.text(self.path)
            columns = [
                xxhash64("_metadata.file_path", "value").alias("message_id"),
                col("value").alias("payload"),
            ]
        else:
            raw_df = (
                reader.schema(to_ddl(MESSAGES)).format(self.file_format).load(self.path)
            )
            columns = ["message_id", "payload"]
        batch_id_col = unix_seconds("_metadata.file_modification_time").alias(
            "batch_id"
        )
        messages_df = raw_df.select(*columns, batch_id_col, "_metadata.file_path")
        return messages_df.join(skipped_files_df, "file_path", "left_anti").select(
            *MESSAGES
        )

    def _files_at_first_start(
        self, spark: SparkSession, state_dir: Location
    ) -> DataFrame:
        manifest = state_dir / "skipped"
        if not manifest.exists():
            folder = Location(spark, self.path).make_folder()
            files_df = spark.read.format("binaryFile").load(
                folder.path, recursiveFileLookup=True
            )
            manifest.write_rows(files_df.select("_metadata.file_path"))
        return manifest.read_rows({"file_path": "string"})


@dataclass(frozen=True)
class KafkaTopic(Feed):
    """A Kafka topic of JSON values, usable as a source or a sink. Requires the Spark Kafka connector.

    Reads start at the latest offset and resume from the checkpoint. Writes are at-least-once.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, url: str) -> "KafkaTopic":
        """Parse a ``kafka://SERVERS/TOPIC`` URL, with optional connector options in the query string."""
        parts = urlsplit(url)
        if parts.scheme != "kafka" or not parts.netloc or not parts.path.strip("/"):
            raise ValueError(f"expected kafka://SERVERS/TOPIC, not {url}")
        return cls(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))

    def stream(self, spark: SparkSession, state_dir: Location) -> DataFrame:
        max_offsets = str(LIVE_MESSAGES_PER_TRIGGER)
        options = self._options(
            subscribe=self.topic,
            startingOffsets="latest",
            maxOffsetsPerTrigger=max_offsets,
        )
        return self.to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, df: DataFrame, span: Span | None = None) -> None:
        self.to_records(df).write.format("kafka").options(
            **self._options(topic=self.topic)
        ).save()

    @staticmethod
    def to_messages(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages batched by timestamp. IDs encode partition and offset; keys are ignored."""
        message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
            "offset"
        )
        return kafka_df.select(
            message_id, unix_seconds("timestamp"), col("value").cast("string")
        ).toDF(*MESSAGES)

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        """Convert messages to Kafka records without a key."""
        return messages_df.select(col("payload").alias("value"))

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
