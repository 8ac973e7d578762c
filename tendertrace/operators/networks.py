"""Graph analysis of framework agreement hierarchies and subcontracting networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.operators.distances import shortest_path_lengths
from tendertrace.operators.graphs import find_chain_roots, connected_components
from tendertrace.operators.skew import salted_join
from tendertrace.procurement import FIRM, FRAMEWORK_TENDER, CONTRACTING_FIRM, TENDER


def find_root_agreements(notices: DataFrame) -> DataFrame:
    """Find the root agreement of each tender under a framework agreement, flagging chains that reach a cycle.

    If a tender's notices reference multiple agreements, the smallest ID is used as its parent.
    """
    parents = (
        notices.dropna(subset=[TENDER, FRAMEWORK_TENDER])
        .groupBy(TENDER)
        .agg(F.min(FRAMEWORK_TENDER))
    )
    roots = find_chain_roots(parents.toDF("node", "parent"))
    known_tenders = notices.select(
        F.col(TENDER).alias("root"), F.lit(True).alias("known")
    ).distinct()
    return salted_join(roots, known_tenders, ["root"], "left").selectExpr(
        f"node AS {TENDER}",
        "parent AS parent_cig",
        "root AS root_cig",
        "depth",
        "IF(root IS NULL, NULL, known IS NOT NULL) AS root_known",
        "root IS NULL AS in_ring",
    )


def find_firm_networks(subcontracts: DataFrame) -> DataFrame:
    """Return each firm's connected component in the cross-tender subcontracting graph and its direct partner count."""
    edges = (
        subcontracts.where(F.col(CONTRACTING_FIRM) != F.col(FIRM))
        .select(
            F.least(CONTRACTING_FIRM, FIRM).alias("a"),
            F.greatest(CONTRACTING_FIRM, FIRM).alias("b"),
        )
        .distinct()
    )
    partner_counts = (
        edges.selectExpr("explode(array(a, b)) AS firm")
        .groupBy("firm")
        .agg(F.count("*").alias("n_partners"))
    )
    return (
        connected_components(edges)
        .toDF("firm", "network_id", "network_size")
        .join(partner_counts, "firm")
    )


def compute_firm_tiers(awards: DataFrame, subcontracts: DataFrame) -> DataFrame:
    """Compute each firm's subcontracting tier per tender: the minimum hops from a winner, or null if unreachable."""
    edges = (
        subcontracts.select(TENDER, CONTRACTING_FIRM, FIRM)
        .dropna()
        .toDF("graph", "source", "target")
    )
    winners = awards.select(TENDER, FIRM).dropna().toDF("graph", "node")
    return shortest_path_lengths(edges, winners).toDF(TENDER, "firm", "tier")
