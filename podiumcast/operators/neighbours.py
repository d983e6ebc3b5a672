"""Find exact nearest neighbours using equi-joins on the cells of a balanced spatial partition.

Candidates are split at quantiles, one coordinate at a time, into cells with equal row counts. A
query point first searches its own cell, which bounds the distance to its k-th neighbour, and then
only the cells within that radius. Every cell is small, so no step compares all pairs.
"""

import math
from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.functions.numbers import total
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.ranking import top_per_group
from podiumcast.scratch import materialize
from podiumcast.sizing import use_all_cores

CELL_SIZE = 128
_SPLITS_PER_LEVEL = 4
# Upper bound on the jitter added to coordinates so that a split can separate equal values.
_JITTER = 1e-7


class _PartitionLevel(NamedTuple):
    """One level of the partition tree: the split points of each ``cell`` along one coordinate."""

    coordinate: str
    cuts: DataFrame


def _assign_child_cells(
    df: DataFrame, level: _PartitionLevel, position: Column
) -> DataFrame:
    """Assign each row to the child cell that contains ``position``."""
    child_index = total(
        (position > F.col(f"cut_{i}")).cast("int") for i in range(1, _SPLITS_PER_LEVEL)
    )
    joined_df = lookup_join(df, level.cuts, ["cell"], "inner")
    return joined_df.withColumn(
        "cell", F.col("cell") * _SPLITS_PER_LEVEL + child_index
    ).select(*df.columns)


def _replicate_probes(queries_df: DataFrame, level: _PartitionLevel) -> DataFrame:
    """Replicate each query point to every child cell within its ``radius``."""
    position = F.col(level.coordinate)
    offset_col = f"gap_{level.coordinate}"
    bounds = [
        F.lit(-math.inf),
        *[F.col(f"cut_{i}") for i in range(1, _SPLITS_PER_LEVEL)],
        F.lit(math.inf),
    ]
    child_offsets = [
        F.greatest(offset_col, low - position - _JITTER, position - high)
        for low, high in zip(bounds, bounds[1:])
    ]
    replicated_df = (
        lookup_join(queries_df, level.cuts, ["cell"], "inner")
        .select("*", F.posexplode(F.array(*child_offsets)).alias("slab", "slab_gap"))
        .withColumns(
            {
                "cell": F.col("cell") * _SPLITS_PER_LEVEL + F.col("slab"),
                offset_col: F.col("slab_gap"),
            }
        )
        .select(*queries_df.columns)
    )
    distance_to_cell = _length(
        [F.col(name) for name in queries_df.columns if name.startswith("gap_")]
    )
    return replicated_df.filter(distance_to_cell <= F.col("radius"))


def _length(offsets: Sequence[Column]) -> Column:
    return F.sqrt(total(offset * offset for offset in offsets))


def _partition_points(
    points_df: DataFrame,
    keys: Sequence[str],
    coordinates: Sequence[str],
    cell_size: int,
) -> tuple[DataFrame, list[_PartitionLevel]]:
    """Assign each point in the root ``cell`` to a leaf cell, and return the points and the partition levels."""
    n_points, *stddevs = points_df.agg(
        F.count("*"), *map(F.stddev_pop, coordinates)
    ).first()
    non_constant_cols = [name for name, stddev in zip(coordinates, stddevs) if stddev]
    depth = math.ceil(math.log(max(n_points / cell_size, 1), _SPLITS_PER_LEVEL))

    assigned_df, levels = points_df, []
    for level_no, coordinate in enumerate(islice(cycle(non_constant_cols), depth)):
        noise = F.pmod(F.xxhash64(*keys, F.lit(level_no)), F.lit(2**31)) / 2**31
        position = F.col(coordinate) + noise * _JITTER
        quantiles = F.percentile_approx(
            position, [i / _SPLITS_PER_LEVEL for i in range(1, _SPLITS_PER_LEVEL)], 1000
        )
        splits_df = assigned_df.groupBy("cell").agg(
            *[quantiles[i - 1].alias(f"cut_{i}") for i in range(1, _SPLITS_PER_LEVEL)]
        )
        levels.append(_PartitionLevel(coordinate, materialize(splits_df)))
        assigned_df = materialize(
            _assign_child_cells(assigned_df, levels[-1], position)
        )
    return assigned_df, levels


def nearest_neighbours(
    queries_df: DataFrame, candidates_df: DataFrame, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query point, with ``neighbour_no`` and Euclidean ``distance``.

    Coordinates must be standardised and non-null. The other columns of each input identify its
    rows and must differ in name between the inputs. Ties are broken by the candidates' columns.
    """
    keys = [name for name in candidates_df.columns if name not in coordinates]
    root_cell = {"cell": F.lit(0).cast("bigint")}
    # At most k candidates with identical coordinates can be selected, and duplicate query points share a result.
    points_df = materialize(
        top_per_group(candidates_df, coordinates, keys, k, "_copy")
        .drop("_copy")
        .withColumns(root_cell)
    )
    distinct_queries_df = materialize(
        queries_df.select(*coordinates).distinct().withColumns(root_cell)
    )
    assigned_df, levels = _partition_points(
        points_df, keys, coordinates, max(CELL_SIZE, 4 * _SPLITS_PER_LEVEL * k)
    )
    index_df = materialize(
        assigned_df.withColumnsRenamed({name: f"_{name}" for name in coordinates})
    )

    def find_nearest(query_cells_df: DataFrame) -> DataFrame:
        distance = _length([F.col(name) - F.col(f"_{name}") for name in coordinates])
        pairs_df = lookup_join(query_cells_df, index_df, ["cell"], "inner").withColumn(
            "distance", distance
        )
        within_radius_df = pairs_df.filter(F.col("distance") <= F.col("radius"))
        return top_per_group(
            within_radius_df, coordinates, ["distance", *keys], k, "neighbour_no"
        )

    initial_cells_df = distinct_queries_df.withColumn("radius", F.lit(math.inf))
    for level in levels:
        initial_cells_df = _assign_child_cells(
            initial_cells_df, level, F.col(level.coordinate)
        )
    radius = F.when(F.count("*") == k, F.max("distance")).otherwise(math.inf)
    radii_df = materialize(
        find_nearest(initial_cells_df)
        .groupBy(*coordinates)
        .agg(radius.alias("radius"))
        .withColumns(root_cell)
    )

    initial_offsets = {f"gap_{name}": F.lit(0.0) for name in coordinates}
    query_cells_df = use_all_cores(radii_df, *coordinates).withColumns(initial_offsets)
    for level in levels:
        query_cells_df = _replicate_probes(query_cells_df, level)
    neighbours_df = find_nearest(query_cells_df).select(
        *coordinates, "neighbour_no", *keys, "distance"
    )
    return lookup_join(queries_df, neighbours_df, coordinates, "inner").drop(
        *coordinates
    )
