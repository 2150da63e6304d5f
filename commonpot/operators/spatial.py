"""Point-in-polygon matching as an equi-join on grid cells, using planar longitude and latitude.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses an odd number of
edges, including the edges of holes. Each grid cell indexes only the edges that a ray from inside it
can cross, so a point joins to one row and is tested against only a few edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.operators.scaling import prepare_lookup

CELL_DEGREES = 2.0


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are in range and not (0, 0), which means "unknown"."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def with_containing_polygon_names(
    points: DataFrame, polygons: DataFrame, output_col: str
) -> DataFrame:
    """Add the distinct names of the polygons containing each point; null or empty if none match.

    `polygons` has the columns `name` and `rings`, as returned by `sources.shapes.parse_polygons`.
    """
    x, y = F.col("longitude"), F.col("latitude")

    def intersects_ray(edge: Column) -> Column:
        intersection_x = edge.x1 + (edge.x2 - edge.x1) * (y - edge.y1) / (
            edge.y2 - edge.y1
        )
        return ((edge.y1 > y) != (edge.y2 > y)) & (x < intersection_x)

    containing_polygons = F.filter(
        "_polygons",
        lambda polygon: F.size(F.filter(polygon.edges, intersects_ray)) % 2 == 1,
    )
    cell_keys = {
        "_row": F.when(has_valid_coordinates(), _cell_index(y)),
        "_column": _cell_index(x),
    }
    return (
        points.withColumns(cell_keys)
        .join(prepare_lookup(_build_grid_index(polygons)), list(cell_keys), "left")
        .select(
            *points.columns,
            F.array_distinct(containing_polygons["name"]).alias(output_col)
        )
    )


def _cell_index(degrees: Column) -> Column:
    """Return the grid cell index of a coordinate, clamping the coordinate to [-180, 180]."""
    return F.floor(
        F.greatest(F.least(degrees, F.lit(180.0)), F.lit(-180.0)) / CELL_DEGREES
    )


def _build_grid_index(polygons: DataFrame) -> DataFrame:
    """Index candidate polygons by grid cell, each with the edges a ray from that cell can cross."""
    edges = polygons.select(
        "name", F.flatten(F.transform("rings", _non_horizontal_edges)).alias("edges")
    )
    grid_rows = edges.withColumn("_row", _explode_spanned_cells("y1", "y2")).withColumn(
        "edges",
        F.filter(
            "edges",
            lambda edge: F.col("_row").between(
                _cell_index(F.least(edge.y1, edge.y2)),
                _cell_index(F.greatest(edge.y1, edge.y2)),
            ),
        ),
    )
    grid_cells = grid_rows.withColumn(
        "_column", _explode_spanned_cells("x1", "x2")
    ).withColumn(
        "edges",
        F.filter(
            "edges",
            lambda edge: _cell_index(F.greatest(edge.x1, edge.x2)) >= F.col("_column"),
        ),
    )
    return grid_cells.groupBy("_row", "_column").agg(
        F.collect_list(F.struct("name", "edges")).alias("_polygons")
    )


def _non_horizontal_edges(ring: Column) -> Column:
    """Build edges from consecutive vertices, dropping horizontal edges as no ray crosses them."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = ring[(index + 1) % F.size(ring)]
        return F.struct(
            vertex.x.alias("x1"),
            vertex.y.alias("y1"),
            next_vertex.x.alias("x2"),
            next_vertex.y.alias("y2"),
        )

    return F.filter(F.transform(ring, build_edge), lambda edge: edge.y1 != edge.y2)


def _explode_spanned_cells(start_field: str, end_field: str) -> Column:
    """Explode to one row per grid cell between the edges' min and max coordinates on one axis."""
    coordinates = F.concat(F.col("edges")[start_field], F.col("edges")[end_field])
    cell_indices = F.sequence(
        _cell_index(F.array_min(coordinates)), _cell_index(F.array_max(coordinates))
    )
    return F.explode(F.when(F.size("edges") > 0, cell_indices))
