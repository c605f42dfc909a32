"""Streaming source for Parquet files arriving in a landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallymill.parallelism import task_count
from tallymill.session import create_child_session

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session for a stateful streaming query.

    RocksDB lets state grow beyond executor memory, and changelog checkpointing saves only each batch's changes.
    Spark never coalesces state partitions, so the partition count is based on the number of cores. It is fixed
    when the query first starts.
    """
    return create_child_session(
        spark,
        {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(task_count(spark)),
        },
    )


@dataclass(frozen=True)
class Inbox:
    """A landing folder. `progress_folder` is the checkpoint location and `batch_bytes` limits micro-batch size."""

    folder: str
    progress_folder: str
    batch_bytes: int = 256 << 30

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema."""
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(self.folder)
        )

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        writer.option("checkpointLocation", self.progress_folder).trigger(
            availableNow=True
        ).start().awaitTermination()
