"""File-based state between micro-batches, for jobs where Spark's state store would send a hot key to a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugewell.sources.batch_folder import READY_MARKER, BatchFolder, BatchId
from gaugewell.sources.storage import OwnFolder, create_small_df
from gaugewell.streaming.runtime import StreamSettings


class BatchStateStore(BatchFolder):
    """State stored in the checkpoint as one Parquet directory per batch."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, schema: StructType | str
    ):
        super().__init__(spark, f"{settings.checkpoint}/carried")
        self._schema = schema
        self._own: OwnFolder | None = None

    def into(self, batch_number: int) -> DataFrame:
        """Load the latest state saved before ``batch_number``, or an empty DataFrame if there is none."""
        batch_by_path = {
            f"{self.path}/{name}": int(name.split("-")[-2])
            for name in self.storage.visible_names(self.path)
        }
        prior_paths = [
            path
            for path in batch_by_path
            if batch_by_path[path] < batch_number
            and self.storage.exists(f"{path}/{READY_MARKER}")
        ]
        if not prior_paths:
            return create_small_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(
            max(prior_paths, key=batch_by_path.get)
        )

    def save(self, rows: DataFrame, stamp: BatchId) -> None:
        """Save the state for the next batch. Call this last in a batch, since it deletes the previous state."""
        _, state_dir = self._write_once("", stamp, rows.write.parquet)
        self.record(stamp)
        if self._own:
            self._own.remove()
        self._own = state_dir
