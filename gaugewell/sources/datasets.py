"""Input tables of a telemetry dataset, stored in a directory with one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from gaugewell import schemas
from gaugewell.sources.topics import FolderTopic, stream_parquet


class Dataset:
    """Reads each table with an explicit schema to avoid schema inference from Parquet footers."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    @property
    def messages(self) -> DataFrame:
        """The undecoded message log for all topics."""
        return self._read("sensor_messages", schemas.MESSAGE)

    @property
    def topic(self) -> FolderTopic:
        """The readings topic within the message log."""
        return FolderTopic(self.path("sensor_messages"))

    @property
    def topic_messages(self) -> DataFrame:
        return self.topic.read_retained(self.spark)

    @property
    def topic_stream(self) -> DataFrame:
        """The readings topic as a stream of size-limited micro-batches, with no ordering guarantee."""
        return self.topic.read_messages(self.spark, in_portions=True)

    @property
    def readings(self) -> DataFrame:
        """Typed readings with their arrival time, partition and offset, one row per delivery."""
        return self._read("sensor_readings", schemas.DELIVERED_READING)

    @property
    def reading_stream(self) -> DataFrame:
        """The readings as a stream. All available files are read in one micro-batch, so file order does not matter."""
        return stream_parquet(
            self.spark, self.path("sensor_readings"), schemas.DELIVERED_READING
        )

    @property
    def unordered_reading_stream(self) -> DataFrame:
        """The readings as a stream of size-limited micro-batches, with no ordering guarantee."""
        return stream_parquet(
            self.spark,
            self.path("sensor_readings"),
            schemas.DELIVERED_READING,
            in_portions=True,
        )

    @property
    def lake(self) -> DataFrame:
        """The raw lake rows, including duplicates and faulty readings."""
        return self._read("sensor_readings_raw", schemas.RAW_READING)

    @property
    def specs(self) -> DataFrame:
        return self._read("metric_specs", schemas.METRIC_SPEC)

    @property
    def commits(self) -> DataFrame:
        return self._read("offset_commits", schemas.OFFSET_COMMIT)

    @property
    def roster(self) -> DataFrame:
        return self._read("device_roster", schemas.ROSTER_ENTRY)

    @property
    def labels(self) -> DataFrame:
        return self._read("fault_labels", schemas.FAULT_LABEL)

    @property
    def catalog_export(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Exported catalog metadata: table snapshots, files added or removed per snapshot, and the storage listing."""
        return (
            self._read("lake_snapshots", schemas.LAKE_SNAPSHOT),
            self._read("lake_file_changes", schemas.LAKE_FILE_CHANGE),
            self._read("lake_files", schemas.LAKE_FILE),
        )
