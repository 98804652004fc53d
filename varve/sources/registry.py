"""Look up source tables by logical name, so that jobs do not depend on input locations."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varve.sources.schemas import DECLARED_SCHEMAS, conform_to_schema


class Sources:
    """Resolves a source name through ``readers`` if registered there, otherwise as NAME.parquet in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        readers: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.readers = dict(readers or {})

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table and conform it to ``schema`` (default: its declared schema). Raise on missing columns."""
        df = self.read_as_stored(name)
        schema = schema or DECLARED_SCHEMAS.get(name)
        return conform_to_schema(df, schema, name, drop_extra=True) if schema else df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table without enforcing a schema."""
        if name in self.readers:
            return self.readers[name]()
        if self.folder is None:
            raise ValueError(
                f"unknown source {name!r}; known are {sorted(self.readers)}"
            )
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
