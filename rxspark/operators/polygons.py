"""Point-in-polygon spatial join on planar coordinates, implemented with equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_xor,
    bool_or,
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
)

from rxspark.runtime import checkpoint

# Points within this distance of an edge count as on it, since doubles cannot store decimal coordinates exactly.
EDGE_TOLERANCE = 1e-12

# Minimum grid cell size and band height, even for degenerate polygons with zero extent.
MIN_EXTENT = 1e-6


def points_in_polygons(points: DataFrame, rings: DataFrame) -> DataFrame:
    """Return `x`, `y` and `polygon` for every distinct point and each polygon that contains it.

    `points` has `x` and `y`. `rings` has `polygon` (any key), `ring_no` (0 for the outer ring, positive
    for holes) and the coordinate arrays `xs` and `ys`. Points on any ring count as contained.

    A grid index finds the polygons whose bounding box contains a point. Each polygon is also split
    into horizontal bands, so ray casting tests only the few edges in the point's band. Neither side
    has to fit in memory, and no point is tested against a polygon's entire boundary.
    """
    edges = checkpoint(_build_edges(rings))
    boxes = checkpoint(_compute_bounding_boxes(edges))
    candidates = _join_points_to_boxes(
        points.select("x", "y").dropna().distinct(), boxes
    )
    bands = sequence(_band_index(least("y1", "y2")), _band_index(greatest("y1", "y2")))
    banded_edges = edges.join(boxes, "polygon").select(
        *edges.columns, explode(bands).alias("band")
    )
    point_edge_pairs = candidates.select(
        "x", "y", "polygon", _band_index(col("y")).alias("band")
    ).join(banded_edges, ["polygon", "band"])
    ring_results = _ray_cast_rings(point_edge_pairs)
    in_outer = bool_or(expr("ring_no = 0 AND (inside OR touches)"))
    in_hole = bool_or(expr("ring_no > 0 AND inside AND NOT touches"))
    containment = ring_results.groupBy("x", "y", "polygon").agg(
        (in_outer & ~in_hole).alias("contained")
    )
    return containment.filter("contained").drop("contained")


def _build_edges(rings: DataFrame) -> DataFrame:
    """Pair each vertex with the next, closing any open rings."""

    def rotate_left(column_name: str) -> Column:
        return concat(
            F.slice(column_name, 2, size(column_name)), F.slice(column_name, 1, 1)
        )

    endpoints = arrays_zip("xs", "ys", rotate_left("xs"), rotate_left("ys"))
    edges = rings.select(
        "polygon", "ring_no", inline(endpoints).alias("x1", "y1", "x2", "y2")
    )
    return edges.filter("abs(x1) + abs(y1) + abs(x2) + abs(y2) < double('infinity')")


def _compute_bounding_boxes(edges: DataFrame) -> DataFrame:
    """Compute each polygon's bounding box, band height and grid cell size.

    Band height is the mean edge height, so each edge falls in about two bands. Cell size is the box's
    extent rounded up to a power of two, so a polygon of any size overlaps at most four cells.
    """
    boxes = edges.groupBy("polygon").agg(
        F.min("x1").alias("west"),
        F.max("x1").alias("east"),
        F.min("y1").alias("south"),
        F.max("y1").alias("north"),
        greatest(avg(expr("abs(y2 - y1)")), lit(MIN_EXTENT)).alias("band_height"),
    )
    extent = greatest(expr("east - west"), expr("north - south"), lit(MIN_EXTENT))
    return boxes.withColumn("cell_size", F.pow(lit(2.0), ceil(log2(extent))))


def _band_index(y: Column) -> Column:
    return floor((y - col("south")) / col("band_height"))


def _join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the bounding boxes that contain them, using one grid per cell size.

    Cell sizes are powers of two, so there are only a few grids to probe.
    """
    cell_sizes = [
        row.cell_size for row in boxes.select("cell_size").distinct().collect()
    ]

    def cell_index(coordinate: str) -> Column:
        return floor(col(coordinate) / col("cell_size"))

    box_cells = boxes.withColumn(
        "cell_x", explode(sequence(cell_index("west"), cell_index("east")))
    )
    box_cells = box_cells.withColumn(
        "cell_y", explode(sequence(cell_index("south"), cell_index("north")))
    )
    point_cells = points.withColumn(
        "cell_size", explode(lit(cell_sizes).cast("array<double>"))
    )
    point_cells = point_cells.withColumns(
        {"cell_x": cell_index("x"), "cell_y": cell_index("y")}
    )
    candidates = point_cells.join(box_cells, ["cell_size", "cell_x", "cell_y"])
    return candidates.filter("x BETWEEN west AND east AND y BETWEEN south AND north")


def _ray_cast_rings(point_edge_pairs: DataFrame) -> DataFrame:
    """Flag whether each point `touches` a ring, and whether it is `inside` by the even-odd rule on an eastward ray."""
    x, y, x1, y1, x2, y2 = (col(name) for name in ("x", "y", "x1", "y1", "x2", "y2"))
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    crosses = ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    touches = (
        (F.abs(cross_product) <= hypot(x2 - x1, y2 - y1) * EDGE_TOLERANCE)
        & x.between(least(x1, x2), greatest(x1, x2))
        & y.between(least(y1, y2), greatest(y1, y2))
    )
    return point_edge_pairs.groupBy("x", "y", "polygon", "ring_no").agg(
        (bit_xor(crosses.cast("int")) == 1).alias("inside"),
        bool_or(touches).alias("touches"),
    )
