"""Date-partitioned CSV output at stable paths, for consumers that do not use this library."""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tandemhours.errors import MissingInputError
from tandemhours.files import OutputFolder
from tandemhours.periods import Period, period_to_fields, period_from_record
from tandemhours.sinks.writing import create_empty_df, write_files, write_header
from tandemhours.sources.csv_files import LOSSLESS_READ_OPTIONS

_PERIOD_FILE = "_period.json"


class DatePartitionedCsv:
    """A CSV table at ``path/NAME/run_date=D``. Each partition holds only its latest write."""

    def __init__(self, spark: SparkSession, path: str, name: str, schema: StructType):
        self._spark = spark
        self._root = OutputFolder(spark, path)
        self._name = name
        self._schema = schema

    def dates(self) -> list[str]:
        """Return the saved run dates as sorted strings."""
        return [name.partition("=")[2] for name in self._root.glob(self._day("*"))]

    def location(self, run_date: date | str) -> str:
        """Return the partition path for a run date, whether or not it exists yet."""
        return self._root / self._day(run_date)

    def files(self, run_date: date | str) -> list[str]:
        """Return the sorted names of the CSV files in a partition."""
        return [
            name.rpartition("/")[2]
            for name in self._root.glob(f"{self._day(run_date)}/*.csv")
        ]

    def period(self, run_date: date | str) -> Period | None:
        """Return the reporting period saved with a partition, if any."""
        period_path = f"{self._day(run_date)}/{_PERIOD_FILE}"
        if not self._root.exists(period_path):
            return None
        return period_from_record(json.loads(self._root.read_text(period_path)))

    def read(self, run_dates: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given run dates, or all by default. Raise if a requested date is missing."""
        saved_dates = self.dates()
        requested_dates = (
            saved_dates if run_dates is None else sorted(set(map(str, run_dates)))
        )
        if missing_dates := sorted(set(requested_dates) - set(saved_dates)):
            raise MissingInputError(
                f"{self._root / self._name} has nothing for {missing_dates[0]}"
            )
        if not requested_dates:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).options(**LOSSLESS_READ_OPTIONS)
        df = reader.option("basePath", self._root / self._name).csv(
            [*map(self.location, requested_dates)]
        )
        return df.select(*self._schema.names)

    def write(
        self,
        rows: DataFrame,
        run_dates: Iterable[date | str],
        period: Period | None = None,
        **options,
    ) -> dict[str, int]:
        """Overwrite ``run_dates`` and any other partitions in ``rows``, and return write metrics.

        A listed date with no rows gets a header-only file. No partition is replaced until all files
        are written, and ``period`` is published with them. ``options`` are passed to ``write_files``.
        """
        rows = rows.select(*self._schema.names)
        with self._root.drafting() as staging_dir:
            metrics = write_files(
                rows, self._root / staging_dir, "run_date", csv=True, **options
            )
            written_dates = {
                name.partition("=")[2]
                for name in self._root.glob(f"{staging_dir}/run_date=*")
            }
            empty_dates = set(map(str, run_dates)) - written_dates
            for run_date in empty_dates:
                write_header(
                    rows.drop("run_date").columns,
                    self._root,
                    f"{staging_dir}/run_date={run_date}",
                )
            for run_date in sorted(written_dates | empty_dates):
                if period:
                    period_json = json.dumps(period_to_fields(period))
                    self._root.create_text(
                        f"{staging_dir}/run_date={run_date}/{_PERIOD_FILE}", period_json
                    )
                self._root.replace(
                    self._day(run_date), f"{staging_dir}/run_date={run_date}"
                )
        return metrics

    def withdraw(self, run_date: date | str) -> None:
        """Remove a partition by moving it to ``_superseded``, as with any replaced folder."""
        self._root.supersede(self._day(run_date))

    def _day(self, run_date: date | str) -> str:
        return f"{self._name}/run_date={run_date}"
