"""Point-in-polygon spatial join, implemented as an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
)

from tallyhouse.functions.columns import Expression, as_column, named
from tallyhouse.functions.geo import point_in_polygon, polygon_edges

# Cell sizes are powers of four in degrees, starting at about 30 metres. Each polygon uses the
# finest grid on which its width and height are at most _MAX_CELLS_PER_AXIS cells.
_GRID_SCALE_FACTOR = 4.0
_MIN_CELL_DEGREES = _GRID_SCALE_FACTOR**-6
_MAX_CELLS_PER_AXIS = 16


def join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, ring_col: str
) -> DataFrame:
    """Join each point (``lat``, ``lng``) to every polygon whose ``ring_col`` contains it.

    Each polygon is replicated to a bounded number of cells, each keeping only the edges that an
    eastward ray from that cell can cross. Points are looked up once per grid resolution in use
    and tested only against those edges. Rings with fewer than three vertices are ignored.
    """
    with_bbox = _with_bbox_and_cell_size(polygons.filter(size(ring_col) >= 3), ring_col)
    cell_sizes = [row._cell for row in with_bbox.select("_cell").distinct().collect()]
    indexed_points = points.withColumn(
        "_cell", explode(lit(cell_sizes).cast("array<double>"))
    ).withColumns({"_row": _cell_index("lat"), "_column": _cell_index("lng")})
    candidates = indexed_points.join(
        _explode_to_cells(with_bbox, ring_col), ["_cell", "_row", "_column"]
    )
    polygon_cols = [name for name in polygons.columns if name != ring_col]
    matches = candidates.filter(point_in_polygon("_edges", "lat", "lng"))
    return matches.select(*points.columns, *polygon_cols)


def _cell_index(degrees: Expression) -> Column:
    return floor(as_column(degrees) / col("_cell"))


def _with_bbox_and_cell_size(polygons: DataFrame, ring_col: str) -> DataFrame:
    with_bbox = polygons.select(
        "*",
        *named(
            _south=f"array_min({ring_col}.lat)",
            _north=f"array_max({ring_col}.lat)",
            _west=f"array_min({ring_col}.lng)",
            _east=f"array_max({ring_col}.lng)",
        ),
    )
    extent = expr("greatest(_north - _south, _east - _west)")
    min_cell_size = greatest(extent / _MAX_CELLS_PER_AXIS, lit(_MIN_CELL_DEGREES))
    return with_bbox.withColumn(
        "_cell", F.pow(_GRID_SCALE_FACTOR, ceil(log(_GRID_SCALE_FACTOR, min_cell_size)))
    )


def _explode_to_cells(polygons_with_bbox: DataFrame, ring_col: str) -> DataFrame:
    def intersects_row(edge: Column) -> Column:
        endpoint_rows = [_cell_index(edge["lat1"]), _cell_index(edge["lat2"])]
        return col("_row").between(least(*endpoint_rows), greatest(*endpoint_rows))

    def is_in_or_east_of_column(edge: Column) -> Column:
        return _cell_index(greatest(edge["lng1"], edge["lng2"])) >= col("_column")

    return (
        polygons_with_bbox.withColumn("_edges", polygon_edges(ring_col))
        .withColumn(
            "_row", explode(sequence(_cell_index("_south"), _cell_index("_north")))
        )
        .withColumn("_edges", F.filter("_edges", intersects_row))
        .withColumn(
            "_column", explode(sequence(_cell_index("_west"), _cell_index("_east")))
        )
        .withColumn("_edges", F.filter("_edges", is_in_or_east_of_column))
    )
