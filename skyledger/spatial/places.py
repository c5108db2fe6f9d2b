"""Coordinate history and distance-based clustering of locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, struct

from skyledger.operators.components import connected_components
from skyledger.operators.dimensions import location_positions
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import build_cell_graph
from skyledger.operators.series import location_window, with_run_number
from skyledger.schemas import HOUR_KEY
from skyledger.scratch import materialize


def coordinate_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's position.

    A version is valid from its first hour until the next version starts. Missing hours do not
    start a new version, but returning to an earlier position does.
    """
    hourly_positions = (
        filter_not_null(fact, *HOUR_KEY, "lat", "lon")
        .groupBy(*HOUR_KEY)
        .agg(F.max(struct("lat", "lon")).alias("position"))
        .select(*HOUR_KEY, "position.*")
    )
    return (
        with_run_number(
            hourly_positions, "validdate", max_gap=None, same=["lat", "lon"]
        )
        .groupBy("location_id", "run_no", "lat", "lon")
        .agg(F.min("validdate").alias("valid_from"), count("*").alias("hour_count"))
        .select(
            "location_id",
            col("run_no").cast("int").alias("version_no"),
            "lat",
            "lon",
            "valid_from",
            lead("valid_from").over(location_window("run_no")).alias("valid_to"),
            "hour_count",
        )
    )


def location_clusters(locations: DataFrame, link_km: float = 5.0) -> DataFrame:
    """Cluster locations with valid coordinates by single linkage, with links up to ``link_km``."""
    nodes, edges = build_cell_graph(location_positions(locations), link_km)
    members = materialize(
        lookup_join(nodes, connected_components(edges), ["node"]).select(
            "location_id", coalesce("component", "node").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("location_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
