"""Storage and cleanup of the manually maintained location lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tandemhours.errors import MissingInputError
from tandemhours.files import OutputFolder
from tandemhours.plans.locations import clean_lookup
from tandemhours.sinks.writing import write_files
from tandemhours.sources.csv_files import LOSSLESS_READ_OPTIONS

_TABLE_NAME = "location_mapping"


class LocationLookup:
    """A CSV working copy of the lookup table. The manually edited source file is never modified.

    Without a ``schema``, all columns are read as strings.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._root = OutputFolder(spark, path)
        self._schema = schema

    def check_out(self, lookup: DataFrame) -> None:
        """Overwrite the working copy with ``lookup``."""
        with self._root.drafting() as staging_dir:
            write_files(lookup, self._root / staging_dir, csv=True)
            self._root.replace(_TABLE_NAME, staging_dir)

    def clean(self) -> DataFrame:
        """Drop duplicate and incomplete rows from the working copy and return the result."""
        self.check_out(clean_lookup(self.read()))
        return self.read()

    def read(self) -> DataFrame:
        """Read the working copy."""
        if not self._root.exists(_TABLE_NAME):
            raise MissingInputError(f"No working copy in {self._root.path}")
        reader = self._spark.read.options(**LOSSLESS_READ_OPTIONS)
        return reader.csv(self._root / _TABLE_NAME, self._schema)
