"""Streaming ingestion of billing entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter

from tandemhours.functions.clock import to_event_time, to_minute_index
from tandemhours.operators.skew import salted_semi_join
from tandemhours.plans.entries import CLIENT_ROLES, with_default_location, with_role
from tandemhours.plans.overlap import SESSION_KEY
from tandemhours.streaming.busy_clients import compute_entry_salt, get_salt_bucket_count
from tandemhours.streaming.job import WatermarkedStreamJob
from tandemhours.streaming.timeliness import is_timely, get_watermark_delay


class SessionIngest(WatermarkedStreamJob):
    """Deduplicates and stores the direct and supervision sessions of known clients.

    Entries that are not timely go to a quarantine table. A session stays in state only for as
    long as a timely duplicate can still arrive.
    """

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        labelled_df = with_role(
            arrivals, self.tables["service_codes"], CLIENT_ROLES, self.rules
        )
        clients = self.tables["therapy_clients"].selectExpr(
            "client_id AS client_contact_id"
        )
        entries = salted_semi_join(
            labelled_df, clients, "client_contact_id", "billing_entry_id"
        )
        end_minute = to_minute_index("service_end_time")
        num_buckets = get_salt_bucket_count(self.busy_clients(), end_minute)
        timely_df = (
            with_default_location(entries.filter(is_timely()))
            .withColumn("salt", when(num_buckets > 1, compute_entry_salt(num_buckets)))
            .select(*SESSION_KEY, "salt", to_event_time(end_minute).alias("ended"))
            .withWatermark("ended", get_watermark_delay())
        )
        # For skewed clients, a first deduplication pass leaves one row per session and salt.
        partially_deduped_df = timely_df.filter("salt IS NOT NULL").dropDuplicates()
        combined_df = timely_df.filter("salt IS NULL").union(partially_deduped_df)
        sessions = combined_df.drop("salt").dropDuplicates().drop("ended")
        return {
            "sessions": self.append_to(sessions, "sessions"),
            "set_aside": self.append_to(entries.filter(~is_timely()), "set_aside"),
        }

    def result(self) -> DataFrame:
        return self.appended("sessions")

    def set_aside(self) -> DataFrame:
        """Return entries that have no end time, or arrived before it or after the deadline."""
        return self.appended("set_aside")
