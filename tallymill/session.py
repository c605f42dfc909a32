"""Spark sessions for the library's jobs."""

import zipfile
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.storage import publishing, resolve
from tallymill.workspace import work_folder

# Let adaptive query execution (AQE) split skewed join partitions, even if that requires an extra shuffle.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
HIVE_METASTORE = {"spark.sql.catalogImplementation": "hive"}

_ARCHIVE_NAME = "tallymill-modules.zip"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it comes from `spark-submit` or the cluster defaults."""
    defaults = {
        **SKEW_JOIN_SETTINGS,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("tallymill").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that inherits the parent's config but has its own temporary views and current database."""
    child = spark.newSession()
    # A builder can add core configs, such as the checkpoint directory, to a running session. `set` would reject them.
    child.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    inherited_conf = child.conf.getAll
    for key, value in {**spark.conf.getAll, **(conf or {})}.items():
        if inherited_conf.get(key) != value:
            child.conf.set(key, value)
    return child


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as rules or settings.

    Passing the rows as an Arrow table embeds them in the query plan, so reading them needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so Python workers can import it."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    archive_path = f"{work_folder(spark, 'package')}/{_ARCHIVE_NAME}"
    with publishing(*resolve(archive_path)) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        for name, source in _iter_module_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    sc.addPyFile(archive_path)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
