"""Graph analyses of providers: care teams linked by shared clients, and supervision chains.

Both functions expect entries labelled with their role.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tandemhours.operators.graph import connected_components, find_nearest_origins
from tandemhours.operators.skew import salted_join
from tandemhours.plans.entries import CLIENT_ROLES, filter_by_role, with_client
from tandemhours.plans.overlap import sum_known_client_overlap
from tandemhours.plans.staff import get_billing_providers
from tandemhours.rules import DIRECT
from tandemhours.workspace import materialize

_EDGE_COLUMNS = ["client_contact_id", "provider_contact_id"]


def find_care_teams(entries: DataFrame) -> DataFrame:
    """Assign each direct provider to a team: a connected component over shared clients.

    Each of a client's providers is linked to the one with the lowest ID (the anchor). This gives
    the same components as linking every pair, with only one edge per client and provider.
    """
    pairs = materialize(
        filter_by_role(entries, DIRECT).select(*_EDGE_COLUMNS).dropna().distinct()
    )
    anchors = pairs.groupBy("client_contact_id").agg(
        F.min("provider_contact_id").alias("anchor")
    )
    with_anchor = salted_join(
        pairs, anchors, "client_contact_id", spread_by="provider_contact_id"
    )
    providers = with_anchor.groupBy(col("provider_contact_id").alias("node")).agg(
        expr("count_if(provider_contact_id = anchor) AS anchored_clients")
    )
    edges = with_anchor.selectExpr("provider_contact_id AS source", "anchor AS target")
    members = materialize(connected_components(providers, edges))
    teams = members.groupBy("component").agg(
        F.min("node").alias("team_id"),
        count("*").alias("provider_count"),
        F.sum("anchored_clients").alias("client_count"),
    )
    return salted_join(members, teams, "component", spread_by="node").selectExpr(
        "node AS provider_contact_id", "team_id", "provider_count", "client_count"
    )


def find_supervision_chains(
    entries: DataFrame, clients: DataFrame, staff: DataFrame
) -> DataFrame:
    """Find each provider's nearest upstream certified analyst in the supervision graph.

    ``hops`` is 0 for analysts and null for providers who are unreachable from any analyst.
    """
    pairs = filter_by_role(entries, *CLIENT_ROLES).select(*_EDGE_COLUMNS).distinct()
    known_client_pairs = with_client(pairs, clients, "left_semi")
    providers = get_billing_providers(known_client_pairs).toDF("node")
    analysts = staff.filter("analyst_rows > 0").selectExpr("contact_id AS node")
    edges = sum_known_client_overlap(
        entries,
        clients,
        col("supervisor_provider_id").alias("source"),
        col("direct_provider_id").alias("target"),
    ).filter("source != target")
    return providers.join(
        find_nearest_origins(analysts, edges), "node", "left"
    ).selectExpr("node AS provider_contact_id", "hops", "origin AS analyst_id")
