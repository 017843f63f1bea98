"""Point-in-polygon join, implemented as an equi-join on grid cells.

Uses ray casting: a point is inside a ring if its eastward ray crosses it an odd number of times.
Each cell stores only the edges that overlap it. Edges further east can be omitted, because the
crossing parity of an edge chain depends only on the y-coordinates of its two endpoints, and every
such chain ends at an edge that exits the cell's column to the east. Edges that exit above the
cell are summarised in one parity bit. Index size therefore grows with the number of edges plus
cells, and each point is tested against only a few edges regardless of shape complexity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from parcelflow.functions.arithmetic import clamp
from parcelflow.functions.columns import evaluate_once
from parcelflow.functions.geometry import Point, has_valid_coordinates, make_point
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import spread, stage
from parcelflow.settings import broadcast_byte_limit

# Cell indices are clamped to this limit, so extreme coordinates map to the outermost cells.
_MAX_CELL_INDEX = 2**30
_MIN_CELL_SIZE = 1e-6
_BYTES_PER_CELL = 128
_EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode `shape` into one row per `ring`, with zero-based `polygon_no` and `ring_no`."""
    keys = [name for name in shapes.columns if name != "shape"]
    polygons = posexplode(when(has_valid_coordinates("shape"), col("shape")))
    return shapes.select(*keys, polygons.alias("polygon_no", "polygon")).select(
        *keys, "polygon_no", posexplode("polygon").alias("ring_no", "ring")
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode `ring` into one row per edge, from its lower endpoint `x1`, `y1` to `x2`, `y2`.

    Adjacent polygons traverse a shared edge in opposite directions. Sorting the endpoints gives
    both the same arithmetic, so rounding errors cannot place a point in both or in neither.
    """
    keys = [name for name in rings.columns if name != "ring"]
    ring = col("ring")
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    edges = inline(arrays_zip(ring, next_vertices)).alias("start", "end")
    endpoints = [
        struct(col(name)[1].alias("y"), col(name)[0].alias("x"))
        for name in ("start", "end")
    ]
    lower = least(*endpoints)
    upper = greatest(*endpoints)
    coordinates = (lower["x"], lower["y"], upper["x"], upper["y"])
    return rings.select(*keys, edges).select(
        *keys, *(value.alias(name) for name, value in zip(_EDGE_COLUMNS, coordinates))
    )


@dataclass(frozen=True)
class ShapeIndex:
    """A reusable spatial grid index for point-in-polygon joins."""

    cells: Lookup
    cell_size: float

    @classmethod
    def of(
        cls, shapes: DataFrame, points: int = 0, cell_size: float | None = None
    ) -> ShapeIndex:
        """Index the `shape` column. The other columns identify a shape and are joined to points.

        Cell size affects only performance. A finer grid is slower to build but faster to query,
        so the default size is derived from `points`, the estimated number of points to join.
        """
        keys = [name for name in shapes.columns if name != "shape"]
        ring = col("ring")
        rings = stage(
            explode_rings(shapes),
            area=F.sum(_bounding_square_area(ring)),
            edges=F.sum(size(ring)),
        )
        if cell_size is None:
            area = rings.figures["area"] or 1.0
            edge_count = rings.figures["edges"] or 1
            max_broadcast_cells = (
                broadcast_byte_limit(shapes.sparkSession) / _BYTES_PER_CELL
            )
            cell_count = max(
                edge_count / 4, min(math.sqrt(points * edge_count), max_broadcast_cells)
            )
            cell_size = max(math.sqrt(area / cell_count), _MIN_CELL_SIZE)
        return cls(Lookup.of(_build_grid_index(rings.rows, keys, cell_size)), cell_size)

    def join(self, df: DataFrame, point: Point, how: str = "left") -> DataFrame:
        """Join each row to every shape that strictly contains its point.

        Points on an edge, in a hole or with a null coordinate do not match.
        """
        probe = make_point("point_x", "point_y")
        cell = _cell_id(
            _cell_index(probe.x, self.cell_size), _cell_index(probe.y, self.cell_size)
        )
        points_df = df.select(
            "*", evaluate_once({"point_x": point.x, "point_y": point.y})
        )
        joined = self.cells.join(
            points_df.withColumn("cell", cell),
            ["cell"],
            how,
            _contains(col("rings"), probe),
        )
        return joined.drop("point_x", "point_y", "cell", "rings")


def _bounding_square_area(ring: Column) -> Column:
    """Return the area of a ring's bounding square. Unlike a bounding box, it is large for slivers."""

    def extent(axis: int) -> Column:
        values = transform(ring, lambda vertex: vertex[axis])
        return array_max(values) - array_min(values)

    return F.pow(greatest(extent(0), extent(1)), 2)


def _cell_index(coordinate: Column, cell_size: float) -> Column:
    return floor(clamp(coordinate / cell_size, -_MAX_CELL_INDEX, _MAX_CELL_INDEX))


def _cell_id(column_no: Column, row_no: Column) -> Column:
    return column_no * (4 * _MAX_CELL_INDEX) + row_no


def _build_grid_index(
    rings: DataFrame, keys: Sequence[str], cell_size: float
) -> DataFrame:
    """Return one row per shape and `cell`, with the `rings` that cross or enclose the cell.

    A ring's `mark` is its one-based polygon number, negated for holes. Cells entirely inside the
    shape need no containment test and have null `rings`.
    """
    x1, y1, x2, y2 = map(col, _EDGE_COLUMNS)
    column_no = col("column_no")
    row_no = col("row_no")
    west = _cell_index(least(x1, x2), cell_size)
    east = _cell_index(greatest(x1, x2), cell_size)
    south = _cell_index(y1, cell_size)
    north = _cell_index(y2, cell_size)
    exits_column = column_no < east
    chain_end_y = when(exits_column, when(x1 > x2, y1).otherwise(y2))

    strip_keys = [*keys, "column_no", "polygon_no", "ring_no"]
    edges_by_column = explode_edges(rings).withColumn(
        "column_no", explode(sequence(west, east))
    )
    boundary_cells = (
        spread(edges_by_column, *keys, "column_no")
        .withColumn("row_no", explode(sequence(south, north)))
        .groupBy(*strip_keys, "row_no")
        .agg(
            collect_list(struct(*_EDGE_COLUMNS)).alias("edges"),
            collect_list(chain_end_y).alias("chain_ends"),
            count_if(exits_column & (row_no == south)).alias("exits"),
        )
    )

    # Scanning north to south, the cells between two consecutive boundary cells are inside the
    # ring if the running count of edges exiting the column is odd.
    scan_window = Window.partitionBy(*strip_keys).orderBy(row_no.desc())
    cumulative_exits = F.sum("exits").over(
        scan_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    last_row = when(
        cumulative_exits % 2 == 1, lead(row_no).over(scan_window) + 1
    ).otherwise(row_no)
    covered_cells = boundary_cells.withColumns(
        {
            "last_row": last_row,
            "odd_above": (cumulative_exits - col("exits")) % 2 == 1,
        }
    ).withColumn("covered_row", explode(sequence("last_row", "row_no")))

    is_boundary = col("covered_row") == row_no
    ring = struct(
        ((col("polygon_no") + 1) * when(col("ring_no") == 0, 1).otherwise(-1)).alias(
            "mark"
        ),
        (~is_boundary | col("odd_above")).alias("odd_above"),
        when(is_boundary, col("edges")).otherwise(array()).alias("edges"),
        when(is_boundary, col("chain_ends")).otherwise(array()).alias("chain_ends"),
    )
    needs_test = bool_or(is_boundary | (col("ring_no") > 0))
    return (
        covered_cells.groupBy(*keys, "column_no", "covered_row")
        .agg(when(needs_test, collect_list(ring)).alias("rings"))
        .select(_cell_id(column_no, col("covered_row")).alias("cell"), *keys, "rings")
    )


def _contains(rings: Column, point: Point) -> Column:
    """Check whether the point is inside an exterior ring, outside its holes and not on any edge."""

    def update_parity(parity: Column, edge: Column) -> Column:
        """Flip the parity if the ray crosses the edge. Propagate null if the point is on the edge."""
        x1, y1, x2, y2 = (edge[name] for name in _EDGE_COLUMNS)
        cross_product = (x2 - x1) * (point.y - y1) - (y2 - y1) * (point.x - x1)
        is_on_edge = point.x.between(least(x1, x2), greatest(x1, x2)) & (
            cross_product == 0
        )
        crosses = (point.y < y2) & (cross_product > 0)
        return when((point.y < y1) | (point.y > y2), parity).when(
            ~is_on_edge, parity != crosses
        )

    def append_if_enclosing(polygon_ids: Column, ring: Column) -> Column:
        initial_parity = aggregate(
            ring["chain_ends"],
            ring["odd_above"],
            lambda acc, end_y: acc != (end_y > point.y),
        )
        parity = aggregate(ring["edges"], initial_parity, update_parity)
        return concat(polygon_ids, array_repeat(ring["mark"], parity.cast("int")))

    def is_inside_any_polygon(polygon_ids: Column) -> Column:
        return exists(
            polygon_ids,
            lambda signed_id: (signed_id > 0)
            & ~array_contains(polygon_ids, -signed_id),
        )

    empty_ids = array().cast("array<int>")
    return rings.isNull() | aggregate(
        rings, empty_ids, append_if_enclosing, is_inside_any_polygon
    )
