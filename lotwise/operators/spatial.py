"""Exact neighbour searches on a planar grid, implemented as equi-joins on grid cells.

A position is ``north`` and ``east`` in metres. Sites that share a position are searched once,
so a default position given to a third of the register does not make the work quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import first_per_group, get_latest_snapshot, top_n_per_group
from lotwise.runtime import checkpoint

POSITION = ("north", "east")

# Projection of station coordinates, given in degrees, onto the grid of the carpark register.
METRES_PER_DEGREE = 111_000
ORIGIN_LATITUDE = -4
ORIGIN_LONGITUDE = 80

# Pad searches by this fraction of a cell, so that floating-point error at a cell boundary cannot
# drop a neighbour. Results are filtered by exact distance afterwards.
_MARGIN = 1e-6

# A box with more than _BOX_TARGETS targets is split into _STRIPS strips along each axis.
_BOX_TARGETS, _STRIPS = 12, 4


def get_carpark_positions(snapshots: DataFrame) -> DataFrame:
    """Return the position of each carpark in the latest register snapshot."""
    return _get_positions(snapshots, "carpark").toDF("carpark_id", *POSITION)


def get_station_positions(snapshots: DataFrame) -> DataFrame:
    """Return the position of each station in the latest station snapshot."""
    return _get_positions(snapshots, "station").select(
        "station_id",
        (METRES_PER_DEGREE * (F.col("station_latitude") - ORIGIN_LATITUDE)).alias(
            "north"
        ),
        (METRES_PER_DEGREE * (F.col("station_longitude") - ORIGIN_LONGITUDE)).alias(
            "east"
        ),
    )


def _get_positions(snapshots: DataFrame, entity: str) -> DataFrame:
    """Return the latest non-null ids and coordinates, keeping the smallest pair for each id."""
    key = f"{entity}_id"
    coordinates = [f"{entity}_latitude", f"{entity}_longitude"]
    positions = get_latest_snapshot(snapshots).select(key, *coordinates).dropna()
    return first_per_group(positions, [key], coordinates)


def radius_join(
    origins: DataFrame,
    targets: DataFrame,
    radius: float,
    same: Sequence[str] = (),
    max_distance: Column | None = None,
) -> DataFrame:
    """Join each origin to the targets within ``radius``, using ``same`` as additional join keys.

    ``max_distance`` overrides the radius per origin, leaving ``radius`` to set only the cell size.
    The result keeps the origin's position and adds ``distance_m``.
    """
    cell_size = F.lit(float(radius))
    max_distance = cell_size if max_distance is None else max_distance
    origin_cells = _explode_neighbour_cells(
        origins, cell_size, cells=max_distance / cell_size
    )
    pairs = origin_cells.join(
        _as_targets(targets, cell_size), [*same, "cell_north", "cell_east"]
    )
    return _with_distance(pairs).filter(F.col("distance_m") <= max_distance)


def knn_join(
    origins: DataFrame, targets: DataFrame, target_id: str, k: int
) -> DataFrame:
    """Join each origin to its ``k`` nearest targets at any distance, breaking ties by smaller id.

    The result adds ``place`` (the rank) and ``distance_m``.
    """
    eligible_targets = top_n_per_group(targets, POSITION, [target_id], k).drop("place")
    candidates = find_knn_candidates(
        origins.select(*POSITION).distinct(), eligible_targets, k
    )
    nearest = top_n_per_group(candidates, POSITION, ["distance_m", target_id], k)
    return lookup_join(origins, nearest, POSITION, "inner")


def find_knn_candidates(positions: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Pair each position with a small set of candidate targets that includes its ``k`` nearest.

    At most ``k`` targets may share a position. All targets start in one bounding box, and overfull
    boxes are split level by level. At each level a position prunes the boxes that lie entirely
    beyond ``k`` other targets, so its work stays small however the targets are distributed.
    """
    members = checkpoint(targets.withColumn("box", F.lit("")))
    frontier = positions.withColumn("box", F.lit(""))
    boxes = _boxes(members)
    needs_split = F.col("targets") > max(_BOX_TARGETS, k)
    while not boxes.filter(needs_split).isEmpty():
        # A child box's id is its parent's id plus one letter.
        child_index = F.when(
            needs_split, _strip_index("north") * _STRIPS + _strip_index("east")
        ).otherwise(0)
        child_id = F.concat("box", F.char(child_index + ord("a"))).alias("box")
        members = checkpoint(
            lookup_join(members, boxes, ["box"]).select(*targets.columns, child_id)
        )
        boxes = _boxes(members)
        children = boxes.withColumn("parent", F.left("box", F.length("box") - 1))
        expanded = lookup_join(
            frontier.withColumnRenamed("box", "parent"), children, ["parent"], "inner"
        )
        frontier = _prune_boxes(expanded, k)
    box_targets = members.withColumnsRenamed(
        {axis: f"target_{axis}" for axis in POSITION}
    )
    return _with_distance(lookup_join(frontier, box_targets, ["box"], "inner")).drop(
        "box"
    )


def _box_bounds() -> list[Column]:
    return [
        *(F.min(axis).alias(f"low_{axis}") for axis in POSITION),
        *(F.max(axis).alias(f"high_{axis}") for axis in POSITION),
    ]


def _box_distances() -> tuple[Column, Column]:
    """Return the minimum and maximum distance from a position to a bounding box."""
    edge_offsets = [
        (F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")) for a in POSITION
    ]
    min_distance = _length(
        *(F.greatest(*offsets, F.lit(0.0)) for offsets in edge_offsets)
    )
    return min_distance, _length(*(F.least(*offsets) for offsets in edge_offsets))


def _boxes(members: DataFrame) -> DataFrame:
    return members.groupBy("box").agg(F.count("*").alias("targets"), *_box_bounds())


def _strip_index(axis: str) -> Column:
    """Return a member's strip index within its box. Opposite edges never share a strip."""
    coord = F.col(axis)
    low = F.col(f"low_{axis}")
    high = F.col(f"high_{axis}")
    index = F.least(F.floor((coord - low) / (high - low) * _STRIPS), F.lit(_STRIPS - 1))
    return F.when(coord == high, _STRIPS - 1).otherwise(index)


def _prune_boxes(boxes: DataFrame, k: int) -> DataFrame:
    """For each position, keep the boxes that overlap a radius known to contain ``k`` targets."""
    min_distance, max_distance = _box_distances()
    window = Window.partitionBy(*POSITION)
    running_count = F.sum("targets").over(window.orderBy("most"))
    bound = F.min(F.when(F.col("within") >= k, F.col("most"))).over(window)
    bounded = (
        boxes.withColumn("most", max_distance)
        .withColumn("within", running_count)
        .withColumn("bound", bound)
    )
    return bounded.filter(min_distance <= F.col("bound")).select(*POSITION, "box")


class Patches:
    """Weighted positions, grouped into square patches whose members are all mutual neighbours.

    This avoids pairwise comparisons in dense areas: a patch is one node for connectivity, and its
    total weight is used when its entire bounding box is within the radius. Members are compared
    individually only on partial overlap. The ``same`` columns partition the plane into layers.
    """

    def __init__(self, positions: DataFrame, radius: float, same: Sequence[str] = ()):
        self._radius = radius
        self._size = radius / 1.5
        self._cell = [*same, "cell_north", "cell_east"]
        gridded = _with_grid_cell(positions, F.lit(self._size))
        boxes = gridded.groupBy(*self._cell).agg(
            F.sum("weight").alias("weight"), *_box_bounds()
        )
        # Checkpoint to make the generated ids stable before anything depends on them.
        self._boxes = checkpoint(
            boxes.withColumn("patch", F.monotonically_increasing_id())
        )
        with_patch_id = gridded.join(
            self._boxes.select(*self._cell, "patch"), self._cell
        )
        self.members = checkpoint(with_patch_id.drop("cell_north", "cell_east"))

    def contacts(self, origins: DataFrame) -> DataFrame:
        """Return the ``weight`` within the radius for each origin and ``other_patch`` in range.

        ``origins`` are rows of :attr:`members`, optionally reassigned to another layer.
        """
        layer_cols = self._cell[:-2]
        origin_cols = [*layer_cols, *POSITION, "patch"]
        origin_cells = _explode_neighbour_cells(
            origins.select(*origin_cols),
            F.lit(self._size),
            cells=self._radius / self._size,
        )
        boxes = origin_cells.join(
            self._boxes.withColumnRenamed("patch", "other_patch"), self._cell
        )

        intersects, covers = (distance <= self._radius for distance in _box_distances())

        targets = self.members.select(*POSITION, "patch", "weight").toDF(
            "target_north", "target_east", "other_patch", "weight"
        )
        partial_overlaps = boxes.filter(intersects & ~covers).select(
            *origin_cols, "other_patch"
        )
        pairs = _with_distance(partial_overlaps.join(targets, "other_patch"))
        contact_cols = [*origin_cols, "other_patch"]
        partial_weights = (
            pairs.filter(F.col("distance_m") <= self._radius)
            .groupBy(*contact_cols)
            .agg(F.sum("weight").alias("weight"))
        )
        return (
            boxes.filter(covers)
            .select(*contact_cols, "weight")
            .unionByName(partial_weights)
        )


def _length(north: Column, east: Column) -> Column:
    return F.sqrt(north * north + east * east)


def _cell_number(axis: str, cell_size: Column, offset: Column | float = 0.0) -> Column:
    """Return the cell index along ``axis``, clamped so that extreme coordinates cannot overflow."""
    max_index = F.lit(1e15)
    return F.floor(
        F.greatest(-max_index, F.least(max_index, F.col(axis) / cell_size + offset))
    )


def _with_grid_cell(df: DataFrame, cell_size: Column) -> DataFrame:
    return df.withColumns(
        {f"cell_{axis}": _cell_number(axis, cell_size) for axis in POSITION}
    )


def _explode_neighbour_cells(
    df: DataFrame, cell_size: Column, cells: Column | float
) -> DataFrame:
    """Explode each row into one row per cell within ``cells`` cell widths along both axes."""
    cells = cells + _MARGIN
    for axis in POSITION:
        cell_range = F.sequence(
            _cell_number(axis, cell_size, -cells), _cell_number(axis, cell_size, cells)
        )
        df = df.withColumn(f"cell_{axis}", F.explode(cell_range))
    return df


def _as_targets(df: DataFrame, cell_size: Column) -> DataFrame:
    return _with_grid_cell(df, cell_size).withColumnsRenamed(
        {axis: f"target_{axis}" for axis in POSITION}
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    distance = _length(*(F.col(axis) - F.col(f"target_{axis}") for axis in POSITION))
    result = pairs.withColumn("distance_m", distance)
    return result.drop("cell_north", "cell_east", "target_north", "target_east")
