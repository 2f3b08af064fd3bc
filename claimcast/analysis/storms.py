"""Detect storms as connected components of weather claims adjacent in space and time.

Points are partitioned into cubic tiles that overlap by one cell, so any two adjacent points
share a tile and the number of points per tile is bounded. Each tile is clustered independently,
then local clusters (fragments) that share a point in an overlap are merged.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from claimcast.operators.components import (
    connected_components,
    label_components_by_min_node,
)
from claimcast.sources.workspace import materialize

_AXES = ["day", "x", "y"]
_TILE_KEY = [f"tile_{axis}" for axis in _AXES]
_FORWARD_NEIGHBOR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)]
)


def storm_clusters(
    claims: DataFrame, tile_side: int = 100, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return one row per cluster, linking claims that are within one day and one grid cell.

    Each cluster is identified by its earliest point. A high ``uncoded_rows`` count suggests an
    uncoded catastrophe.
    """
    points = (
        claims.dropna(subset=["date_of_loss", "grid_x", "grid_y"])
        .groupBy(
            unix_date("date_of_loss").alias("day"),
            col("grid_x").alias("x"),
            col("grid_y").alias("y"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("cat_code").isNull()).alias("uncoded_rows"),
        )
    )
    local_clusters = _find_local_clusters(points, tile_side)
    edges = local_clusters.select("node", inline("overlap")).withColumn(
        "neighbor", F.min("node").over(Window.partitionBy(*_AXES))
    )
    storms = (
        local_clusters.join(connected_components(edges, edges_per_task), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min("first").alias("first"),
            F.max("last_day").alias("last_day"),
            *(
                F.sum(name).alias(name)
                for name in ("point_count", "row_count", "uncoded_rows")
            ),
        )
    )
    return storms.select(
        date_from_unix_date("first.day").alias("first_loss_date"),
        col("first.x").alias("grid_x"),
        col("first.y").alias("grid_y"),
        date_from_unix_date("last_day").alias("last_loss_date"),
        "point_count",
        "row_count",
        "uncoded_rows",
    )


def _find_local_clusters(points: DataFrame, tile_side: int) -> DataFrame:
    """Find the clusters within each tile and assign each a unique ``node`` ID.

    Points replicated across overlapping tiles are counted only in their primary tile.
    """
    tiled = points
    in_primary_tile = lit(True)
    in_overlap = lit(False)
    for axis, tile_col in zip(_AXES, _TILE_KEY):
        primary_tile = floor(col(axis) / tile_side)
        on_boundary = pmod(axis, lit(tile_side)) == 0
        tiled = tiled.withColumn(
            tile_col,
            explode(sequence(primary_tile - on_boundary.cast("int"), primary_tile)),
        )
        in_primary_tile &= col(tile_col) == primary_tile
        in_overlap |= on_boundary

    schema = tiled.withColumn("fragment", lit(0).cast("long")).schema
    point = struct(*_AXES)
    local_clusters = (
        tiled.groupBy(*_TILE_KEY)
        .applyInPandas(_cluster_tile, schema)
        .groupBy(*_TILE_KEY, "fragment")
        .agg(
            F.min(point).alias("first"),
            F.max("day").alias("last_day"),
            count_if(in_primary_tile).alias("point_count"),
            F.sum(when(in_primary_tile, col("row_count"))).alias("row_count"),
            F.sum(when(in_primary_tile, col("uncoded_rows"))).alias("uncoded_rows"),
            collect_list(when(in_overlap, point)).alias("overlap"),
        )
    )
    return materialize(local_clusters.withColumn("node", monotonically_increasing_id()))


def _cluster_tile(points: pd.DataFrame) -> pd.DataFrame:
    cells = points[_AXES].to_numpy(np.int64)
    cells = cells - cells.min(axis=0)
    # Pad each row by one cell so that neighbor offsets cannot wrap around into the next row.
    strides = (cells.max() + 2) ** np.arange(2, -1, -1)
    cell_ids = pd.Index(cells @ strides)
    neighbors = cell_ids.get_indexer(
        np.add.outer(_FORWARD_NEIGHBOR_OFFSETS @ strides, cell_ids.to_numpy()).ravel()
    )
    matches = np.flatnonzero(neighbors >= 0)
    labels = label_components_by_min_node(
        len(cell_ids), matches % len(cell_ids), neighbors[matches]
    )
    return points.assign(fragment=labels)
