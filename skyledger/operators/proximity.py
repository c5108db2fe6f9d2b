"""Exact proximity searches, implemented as equi-joins on grid cells.

Locations cluster in towns, so no single cell size suits them all. The searches refine the grid
until no cell exceeds its capacity, using each cell's bounding box to prune candidates at every
level. Candidates are never capped: only those that are provably too far away are dropped.
"""

import math
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.functions import geo
from skyledger.operators.joins import fits_broadcast, salted_join
from skyledger.scratch import materialize, materialize_with_count
from skyledger.session import get_shuffle_partitions

# Maximum points per cell before splitting. Each level divides the cell size by SPLIT_FACTOR.
CELL_CAPACITY = 64
SPLIT_FACTOR = 8

_MAX_DEPTH = 10
_POSITION = ("latitude", "longitude")

# Spark normalizes floating-point window keys and then no longer recognizes a partitioning on them.
# It does recognize one on their hash, so the windows at every level can reuse a single shuffle.
_SEARCH_KEY = ("position_hash", *_POSITION)

# Upper bound on the size of one cell or point in a hash table.
_ROW_BYTES = 320


def nearest_locations(
    positions: DataFrame, locations: DataFrame, k: int, within_km: float = math.inf
) -> DataFrame:
    """Find the ``k`` nearest locations within ``within_km`` of each distinct (latitude, longitude).

    ``locations`` must have one position per ``location_id``. The result contains the position,
    ``location_id``, ``distance_km`` and a 1-based ``rank_no``; ties are broken by lowest id.
    """
    # Among locations that share a position, only the k lowest ids can appear in the result.
    position_window = Window.partitionBy(*_POSITION).orderBy("location_id")
    targets, target_count = materialize_with_count(
        locations.withColumn("nth", row_number().over(position_window))
        .filter(col("nth") <= k)
        .select("location_id", geo.make_point().alias("place"))
    )

    cell_size_km = geo.WORLD_SIDE_KM
    candidates = (
        positions.select(*_POSITION)
        .distinct()
        .withColumn("position_hash", xxhash64(*_POSITION))
        .repartition(get_shuffle_partitions(positions.sparkSession), "position_hash")
        .withColumn("here", geo.make_point())
        .withColumn("cell", geo.get_grid_cell(col("here"), cell_size_km))
    )
    for cell_count in _count_cells_per_level(targets, cell_size_km):
        cell_size_km /= SPLIT_FACTOR
        candidates = candidates.withColumnRenamed("cell", "parent")
        child_cells = _join_on_cell(
            candidates, _aggregate_cells(targets, cell_size_km), "parent", cell_count
        )
        candidates = _prune_candidate_cells(child_cells, k, geo.chord_km(within_km))

    distance_window = Window.partitionBy(*_SEARCH_KEY).orderBy(
        "distance_km", "location_id"
    )
    targets = targets.withColumn("cell", geo.get_grid_cell(col("place"), cell_size_km))
    return (
        _join_on_cell(candidates, targets, "cell", target_count)
        .withColumn("distance_km", geo.great_circle_km(col("here"), col("place")))
        .filter(col("distance_km") <= within_km)
        .withColumn("rank_no", row_number().over(distance_window))
        .filter(col("rank_no") <= k)
        .select(*_POSITION, "location_id", "distance_km", "rank_no")
    )


def assign_proximity_tiles(
    locations: DataFrame, within_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return both sides, as (location_id, place, tile), of a self-join within ``within_km``.

    The member side assigns each location to one tile. The probe side replicates it to every tile
    that may have a member in range. Joining on ``tile`` pairs a probe with each such member exactly
    once. Dense cells are salted into multiple tiles to spread their pairs across tasks.
    """
    point = col("place")
    radius_km = geo.chord_km(within_km) + geo.DISTANCE_TOLERANCE_KM
    cell_size_km = 2 * radius_km
    points, point_count = materialize_with_count(
        locations.select("location_id", geo.make_point().alias("place"))
    )
    cells = _aggregate_cells(points, cell_size_km).select(
        "cell", "box", ceil(col("points") / CELL_CAPACITY).alias("shards")
    )
    corners = (
        geo.xyz(
            point[axis] + sign * radius_km
            for axis, sign in zip(geo.AXES, signs, strict=True)
        )
        for signs in product((-1, 1), repeat=3)
    )
    nearby_cells = array_distinct(
        array(*(geo.get_grid_cell(corner, cell_size_km) for corner in corners))
    )

    def join_cell_stats(cell: Column) -> DataFrame:
        return _join_on_cell(
            points.withColumn("cell", cell), cells, "cell", point_count
        )

    salt = pmod(xxhash64("location_id"), "shards")
    members = join_cell_stats(geo.get_grid_cell(point, cell_size_km)).withColumn(
        "shard", salt
    )
    probes = (
        join_cell_stats(explode(nearby_cells))
        .filter(geo.min_chord_km(geo.point_to_box(point), col("box")) <= radius_km)
        .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    )
    columns = ("location_id", "place", struct("cell", "shard").alias("tile"))
    return members.select(*columns), probes.select(*columns)


def build_cell_graph(
    locations: DataFrame, within_km: float
) -> tuple[DataFrame, DataFrame]:
    """Build a cell graph that preserves the connected components of locations ``within_km`` apart.

    Nodes are grid cells small enough that all their locations are in range of each other. Returns
    each location's ``node``, and the edges (``source``, ``target``) between nodes that have a pair
    of locations in range.
    """
    radius_km = geo.chord_km(within_km)
    cell_size_km = (radius_km - geo.DISTANCE_TOLERANCE_KM) / math.sqrt(3)
    node_id = _encode_cell(geo.get_grid_cell(col("place"), cell_size_km), cell_size_km)
    location_points = materialize(
        locations.select("location_id", geo.make_point().alias("place"))
    )
    points = location_points.select("place").distinct()

    pairs = _adjacent_cells(
        _aggregate_cells(points, cell_size_km), cell_size_km, radius_km
    )
    confirmed_edges = []
    for _ in _count_cells_per_level(points, cell_size_km):
        cell_size_km /= SPLIT_FACTOR
        refined_pairs = _refine_cell_pairs(
            pairs, _aggregate_cells(points, cell_size_km), radius_km
        )
        confirmed_edges.append(
            materialize(
                refined_pairs.filter("certain").select("source", "target").distinct()
            )
        )
        pairs = materialize(
            refined_pairs.join(confirmed_edges[-1], ["source", "target"], "left_anti")
        )

    def get_cell_points(side: str) -> DataFrame:
        return points.select(
            geo.get_grid_cell(col("place"), cell_size_km), "place"
        ).toDF(side, f"{side}_place")

    is_in_range = (
        geo.great_circle_km(col("here_place"), col("other_place")) <= within_km
    )
    edges = (
        pairs.join(get_cell_points("here"), "here")
        .join(
            get_cell_points("other"),
            (col("there") == col("other")) & is_in_range,
            "left_semi",
        )
        .select("source", "target")
    )
    for level_edges in confirmed_edges:
        edges = edges.unionByName(level_edges)
    return (
        location_points.select("location_id", node_id.alias("node")),
        edges.distinct(),
    )


def _count_cells_per_level(points: DataFrame, cell_size_km: float) -> list[int]:
    """Return the number of non-empty cells after each split, until no cell exceeds capacity."""
    cell = geo.get_grid_cell(
        col("place"), cell_size_km / F.pow(lit(SPLIT_FACTOR), "level")
    )
    levels = sorted(
        points.withColumn("level", explode(sequence(lit(0), lit(_MAX_DEPTH))))
        .groupBy("level", cell)
        .count()
        .groupBy("level")
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    return [
        finer.cells
        for coarser, finer in pairwise(levels)
        if coarser.fullest > CELL_CAPACITY
    ]


def _aggregate_cells(points: DataFrame, cell_size_km: float) -> DataFrame:
    """Return one level's non-empty cells with their parent cell, point count and bounding box."""
    point = col("place")
    return points.groupBy(
        geo.get_grid_cell(point, cell_size_km * SPLIT_FACTOR).alias("parent"),
        geo.get_grid_cell(point, cell_size_km).alias("cell"),
    ).agg(count("*").alias("points"), geo.bounding_box(point).alias("box"))


def _join_on_cell(
    rows: DataFrame, table: DataFrame, join_key: str, table_rows: int
) -> DataFrame:
    """Broadcast ``table`` if the upper bound ``table_rows`` allows; otherwise use a salted join."""
    if fits_broadcast(table_rows * _ROW_BYTES):
        return rows.join(broadcast(table), join_key)
    return salted_join(materialize(rows), table, [join_key])


def _prune_candidate_cells(
    candidates: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Keep the candidate cells that may contain one of each position's ``k`` nearest points.

    Cells are sorted by maximum distance, and the distance at which their cumulative point count
    reaches ``k`` is an upper bound. A cell whose minimum distance exceeds it has no nearer point.
    """
    query_box = geo.point_to_box(col("here"))
    cell_box = col("box")
    distance_window = Window.partitionBy(*_SEARCH_KEY).orderBy("farthest")
    cumulative_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumn("nearest", geo.min_chord_km(query_box, cell_box))
        .filter(col("nearest") <= radius_km)
        .withColumn("farthest", geo.max_chord_km(query_box, cell_box))
        .withColumn("enough", F.sum("points").over(cumulative_window) >= k)
        .withColumn(
            "bound", F.min(when(col("enough"), col("farthest"))).over(full_window)
        )
        .filter(col("bound").isNull() | (col("nearest") <= col("bound")))
        .select(*_SEARCH_KEY, "here", "cell")
    )


def _encode_cell(cell: Column, cell_size_km: float) -> Column:
    """Encode a cell's three coordinates as one 64-bit integer."""
    cells_per_axis = 2**21
    if cell_size_km * cells_per_axis < geo.WORLD_SIDE_KM:
        raise ValueError("the linking distance must be at least 15 metres")
    return (cell["x"] * cells_per_axis + cell["y"]) * cells_per_axis + cell["z"]


def _adjacent_cells(
    cells: DataFrame, cell_size_km: float, radius_km: float
) -> DataFrame:
    """Return unique cell pairs (``here``, ``there``) with bounding boxes within ``radius_km``."""
    forward_offsets = [
        list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    adjacent_cell = geo.xyz(
        col("here")[axis] + col("step")[i] for i, axis in enumerate(geo.AXES)
    )
    return (
        cells.select(col("cell").alias("here"), col("box").alias("here_box"))
        .withColumn("step", explode(lit(forward_offsets)))
        .withColumn("there", adjacent_cell)
        .join(cells.select(col("cell").alias("there"), "box"), "there")
        .filter(geo.min_chord_km(col("here_box"), col("box")) <= radius_km)
        .select(
            _encode_cell(col("here"), cell_size_km).alias("source"),
            _encode_cell(col("there"), cell_size_km).alias("target"),
            "here",
            "there",
        )
    )


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, radius_km: float
) -> DataFrame:
    """Return child cell pairs that may be in range, flagged ``certain`` if all their points are."""
    boxes = (col("here_box"), col("there_box"))
    for side in ("here", "there"):
        child_cells = cells.select("parent", "cell", "box").toDF(
            "parent", side, f"{side}_box"
        )
        pairs = (
            pairs.withColumnRenamed(side, "parent")
            .join(child_cells, "parent")
            .drop("parent")
        )
    all_in_range = (geo.max_chord_km(*boxes) <= radius_km).alias("certain")
    return pairs.filter(geo.min_chord_km(*boxes) <= radius_km).select(
        "source", "target", "here", "there", all_in_range
    )
