"""JSON manifests that record a report's sheet files and reporting period.

Each publication writes its sheets to a separate folder, called an edition, which is never modified
or moved. Its manifest is then written to three locations::

    catalog/0000000007.json       every publication, numbered sequentially
    manifests/2024-03-31.json     the active publication for that run date
    current.json                  the active publication for the latest run date

Each file is written atomically, so it always references one complete report and the matching
period, even if a job fails partway through.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from tandemhours.errors import MissingInputError
from tandemhours.files import OutputFolder
from tandemhours.periods import Period, as_date, period_from_record
from tandemhours.sinks.writing import create_empty_df

CURRENT_MANIFEST = "current.json"

_CATALOG_SCHEMA = (
    "number bigint, run_date date, period_kind string, window_start date, window_end date,"
    " edition string"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one report's completed sheets. Paths are relative to the output folder."""

    run_date: str
    period_kind: str | None
    window_start: str | None
    window_end: str | None
    """Exclusive end date. All three period fields are null if the report's input had no period."""
    edition: str
    files: list[str]
    """All CSV files, in row order."""
    row_count: int
    schema: dict
    number: int = 0
    """Sequence number in the catalog, assigned on publication."""

    @classmethod
    def parse(cls, json_text: str) -> Manifest:
        """Deserialize a manifest from the JSON produced by ``text``."""
        return cls(**json.loads(json_text))

    def text(self) -> str:
        """Serialize the manifest as a single line of JSON."""
        return json.dumps(asdict(self)) + "\n"

    @property
    def period(self) -> Period | None:
        """The period that the report covers."""
        return period_from_record(vars(self))


class ManifestStore:
    """Reads and writes the manifests of one output folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = OutputFolder(spark, path)

    def publish(self, manifest: Manifest) -> None:
        """Make a completed edition the active one for its run date. Safe to retry if interrupted."""
        last_number = self._root.last_number(_get_catalog_path)
        is_in_catalog = (
            last_number > 0
            and self._read(_get_catalog_path(last_number)).edition == manifest.edition
        )
        numbered_manifest = replace(
            manifest, number=last_number if is_in_catalog else last_number + 1
        )
        if not is_in_catalog:
            self._root.create_text(
                _get_catalog_path(numbered_manifest.number), numbered_manifest.text()
            )
        self._root.put_text(
            _get_manifest_path(manifest.run_date), numbered_manifest.text()
        )
        if as_date(manifest.run_date) == self.dates()[-1]:
            self._root.put_text(CURRENT_MANIFEST, numbered_manifest.text())

    def dates(self) -> list[date]:
        """Return the sorted run dates that have a manifest."""
        file_names = (
            path.partition("/")[2] for path in self._root.glob(_get_manifest_path("*"))
        )
        return [as_date(name.removesuffix(".json")) for name in file_names]

    def of(self, run_date: date) -> Manifest:
        """Return the active manifest for a run date."""
        if not self._root.exists(_get_manifest_path(run_date)):
            raise MissingInputError(f"{self._root.path} holds no sheets for {run_date}")
        return self._read(_get_manifest_path(run_date))

    def numbered(self, number: int) -> Manifest:
        """Return the manifest with the given catalog sequence number."""
        if not self._root.exists(_get_catalog_path(number)):
            raise MissingInputError(f"{self._root.path} has no publication {number}")
        return self._read(_get_catalog_path(number))

    def first_like(self, manifest: Manifest) -> int:
        """Return the first publication number with this published manifest's run date and period."""
        matching_df = self.history()
        for column in "run_date", "period_kind", "window_start", "window_end":
            matching_df = matching_df.filter(
                col(column).cast("string").eqNullSafe(getattr(manifest, column))
            )
        return matching_df.agg(F.min("number")).first()[0]

    def named_files(self, run_dates: Iterable[date]) -> DataFrame:
        """Return ``run_date`` and ``file`` for each file in the manifests of one or more dates."""
        reader = self._spark.read.schema("run_date date, files array<string>")
        manifests_df = reader.json(
            [self._root / _get_manifest_path(run_date) for run_date in run_dates],
            mode="FAILFAST",
        )
        return manifests_df.select("run_date", explode("files").alias("file"))

    def history(self) -> DataFrame:
        """Return one row per publication with its ``number``, run date, period and ``edition``."""
        if not self._root.exists(_get_catalog_path(1)):
            return create_empty_df(self._spark, StructType.fromDDL(_CATALOG_SCHEMA))
        return self._spark.read.schema(_CATALOG_SCHEMA).json(
            self._root / "catalog", mode="FAILFAST"
        )

    def _read(self, manifest_path: str) -> Manifest:
        return Manifest.parse(self._root.read_text(manifest_path))


def _get_catalog_path(number: int) -> str:
    return f"catalog/{number:010d}.json"


def _get_manifest_path(run_date: date | str) -> str:
    return f"manifests/{run_date}.json"
