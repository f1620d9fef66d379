"""Detect and salt skewed clients, whose entries would overload one state store partition.

Adaptive query execution does not apply to streaming state, and existing state cannot be
repartitioned. However, a timely entry never ends after it arrives, so hours after the latest
arrival have no state yet. Each delivery is therefore profiled first, and a client whose load has
grown gets more salt buckets from that time on.
"""

import json
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    pmod,
    try_element_at,
)

from tandemhours.functions.clock import MINUTES_PER_HOUR, align_down, to_minute_index
from tandemhours.operators.ordered import get_hot_group_threshold
from tandemhours.session import get_shuffle_partitions

# Approximate number of clock hours spanned by entries that arrive together.
HOURS_PER_BATCH = 8

SkewedClients = dict[str, list[dict]]
"""Salting history by client ID: each item sets the bucket count (``ways``) ``after`` a minute."""


def find_skewed_clients(
    delivery_df: DataFrame, known_clients: SkewedClients, after: int
) -> SkewedClients:
    """Add the clients whose hourly load in a delivery exceeds the average rows per task.

    Each exceeds one task's share of the delivery, so there are fewer such clients than tasks. The
    salt bucket count is the smallest power of four that reduces a client's load to that share.
    """
    spark = delivery_df.sparkSession
    rows_per_task = max(
        delivery_df.count() / get_shuffle_partitions(spark),
        get_hot_group_threshold(spark),
        1,
    )
    hour = align_down(to_minute_index("service_end_time"), MINUTES_PER_HOUR)
    client_loads = (
        delivery_df.dropna(subset=["client_contact_id", "service_end_time"])
        .groupBy("client_contact_id", hour)
        .count()
        .groupBy(col("client_contact_id").cast("string"))
        .agg(greatest(F.max("count"), F.sum("count") / HOURS_PER_BATCH).alias("load"))
        .filter(col("load") > rows_per_task)
    )
    skewed_clients = dict(known_clients)
    for client_id, load in client_loads.collect():
        history, ways = skewed_clients.get(client_id, []), 4 ** ceil(
            log(load / rows_per_task, 4)
        )
        if all(item["ways"] < ways for item in history):
            skewed_clients[client_id] = [*history, {"after": after, "ways": ways}]
    return skewed_clients


def get_salt_bucket_count(skewed_clients: SkewedClients, minute: Column) -> Column:
    """Return the salt bucket count of the row's client at a minute index: 1 or a perfect square."""
    schema = "map<string, array<struct<after: bigint, ways: int>>>"
    histories = from_json(lit(json.dumps(skewed_clients)), schema)
    history = try_element_at(histories, col("client_contact_id").cast("string"))
    return coalesce(
        array_max(F.filter(history, lambda x: x["after"] < minute)["ways"]), lit(1)
    )


def compute_entry_salt(ways: Column) -> Column:
    """Hash the entry ID to a salt below ``ways``, so even duplicate sessions are distributed."""
    return pmod(F.hash("billing_entry_id"), ways)
