"""Stage incoming rows so that a stream reads them in arrival order.

The part files of a delivery are unordered, so a micro-batch with only some of them would advance
the watermark past rows in the others. Each delivery is therefore read in full and partitioned into
slices by arrival time. The slices are released to the stream one at a time.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    count_if,
    lit,
    percentile_approx,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from tandemhours.files import OutputFolder
from tandemhours.session import settings
from tandemhours.sinks.writing import (
    CONCURRENT_WRITER_CONF,
    create_empty_df,
    write_files,
)

_SET_ASIDE_MARKER = -1


@dataclass(frozen=True)
class DeliveryMetadata:
    """Metadata recorded once a delivery has been staged."""

    number: int = 0
    folder: str = "none"
    """The staging directory that holds its pending slices."""
    latest: int | None = None
    """The latest arrival in this or any earlier delivery."""
    set_aside: int = 0
    batch_id: int = -1
    """The ID of the last batch read from the inbox."""
    busy_clients: dict[str, list[dict]] = field(default_factory=dict)


class DeliveryStore:
    """Stores the deliveries of one job, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = OutputFolder(spark, path)
        self.released = self._root / "released/*"

    def last(self) -> DeliveryMetadata:
        """Return the latest delivery's metadata. Its number is 0 if there is none yet."""
        return self._numbered(self._root.last_number(_get_metadata_path))

    def add(
        self,
        rows: DataFrame,
        arrival: Column,
        num_slices: int,
        too_late: Column,
        **extra_metadata,
    ) -> DeliveryMetadata:
        """Stage rows in up to ``num_slices`` slices of similar size, quarantining late rows."""
        boundaries = []
        if num_slices > 1:
            fractions = [n / num_slices for n in range(1, num_slices + 1)]
            (quantiles,) = rows.agg(
                percentile_approx(arrival, fractions, 30 * num_slices)
            ).first()
            boundaries = sorted(set(quantiles or []))[:-1]
        # Count the boundaries below each arrival. A lambda would disable whole-stage codegen.
        sorted_values = sort_array(
            concat(lit(boundaries).cast("array<bigint>"), array(arrival))
        )
        slice_index = coalesce(array_position(sorted_values, arrival) - 1, lit(0))
        folder = f"waiting/{uuid.uuid4().hex}"
        with settings(rows.sparkSession, CONCURRENT_WRITER_CONF):
            metrics = write_files(
                rows.withColumn(
                    "slice", when(too_late, _SET_ASIDE_MARKER).otherwise(slice_index)
                ),
                self._root / folder,
                "slice",
                measure=[
                    F.max(arrival).alias("latest"),
                    count_if(too_late).alias("set_aside"),
                ],
            )
        if not metrics["rows"]:
            # An empty batch lets a new job create its tables.
            rows.limit(0).write.parquet(self._root / f"{folder}/slice=0")
        previous = self.last()
        latest_arrival = max(
            {previous.latest, metrics["latest"]} - {None}, default=None
        )
        delivery = DeliveryMetadata(
            previous.number + 1,
            folder,
            latest_arrival,
            metrics["set_aside"],
            **extra_metadata,
        )
        self._root.create_text(
            _get_metadata_path(delivery.number), json.dumps(asdict(delivery))
        )
        return delivery

    def release(self) -> Iterator[None]:
        """Release pending slices in order. The caller processes each before requesting the next."""
        pending, delivery = [], self.last()
        while paths := self._root.glob(f"{delivery.folder}/slice=*"):
            pending += [
                (delivery.number, int(path.partition("=")[2]), path) for path in paths
            ]
            delivery = self._numbered(delivery.number - 1)
        for number, slice_index, path in sorted(pending):
            if slice_index == _SET_ASIDE_MARKER:
                self._root.move(path, f"set_aside/{number}")
            else:
                self._root.move(path, f"released/{number}_{slice_index}")
                yield

    def set_aside(self, schema: StructType) -> DataFrame:
        """Return all rows quarantined for arriving too late."""
        if not self._root.exists("set_aside"):
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._root / "set_aside/*")

    def _numbered(self, number: int) -> DeliveryMetadata:
        return (
            DeliveryMetadata(
                **json.loads(self._root.read_text(_get_metadata_path(number)))
            )
            if number
            else DeliveryMetadata()
        )


def _get_metadata_path(number: int) -> str:
    return f"notes/{number:010d}.json"
