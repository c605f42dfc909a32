"""Named Parquet tables for intermediate results."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallymill.storage import is_safe_relative_path
from tallymill.workspace import materialize

# Hadoop would interpret these as a glob pattern, an escape or a URI scheme.
_SPECIAL_CHARACTERS = frozenset("*?[]{}\\:")


@dataclass(frozen=True)
class Scratch:
    """A directory of scratch tables, typically one per user."""

    root: str

    @classmethod
    def of_user(cls, spark: SparkSession, base_path: str) -> "Scratch":
        """Return the current user's scratch directory under a shared base path."""
        return cls(f"{base_path.rstrip('/')}/{spark.sparkContext.sparkUser()}")

    def path(self, name: str) -> str:
        """Return a table's path, rejecting names that could resolve outside the root."""
        if not is_safe_relative_path(name) or _SPECIAL_CHARACTERS.intersection(name):
            raise ValueError(f"{name!r} does not name a table inside the scratch root")
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, fail_if_exists: bool = False) -> None:
        """Write a scratch table, overwriting any existing one unless `fail_if_exists` is set.

        Spark deletes the old files before writing, so a DataFrame derived from them is materialized first.
        """
        path = self.path(name)
        if not fail_if_exists and any(
            f"/{name}/" in unquote(file) for file in df.inputFiles()
        ):
            df = materialize(df, "scratch")
        df.write.parquet(path, "errorifexists" if fail_if_exists else "overwrite")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a scratch table by name."""
        return spark.read.parquet(self.path(name))
