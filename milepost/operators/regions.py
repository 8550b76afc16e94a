"""Connected-component labelling of grid cells, such as slow road segments in space and time.

Join-based label propagation needs as many shuffles as a region's diameter. Here each grid tile
is labelled in one task. Only cells on tile borders enter the next pass, with much larger tiles, so
the number of passes is logarithmic in the grid size and no task processes a whole road.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import as_decimal
from milepost.parameters import require_positive
from milepost.sources.scratch import materialize

_TILE_GROWTH_FACTOR = 16
_ROOT_COLUMNS = ["root_x", "root_y"]
# Offsets of the neighbours that sort before a cell, diagonals included.
_PRECEDING_NEIGHBOUR_OFFSETS = ((-1, -1), (-1, 0), (-1, 1), (0, -1))

Cell = tuple[int, int]


def label_regions(cells: DataFrame, keys: Sequence[str], tile: int = 256) -> DataFrame:
    """Add ``root_x`` and ``root_y``, the smallest ``(x, y)`` in each cell's region.

    Cells are distinct integer ``x`` and ``y`` coordinates on one grid per key. Two cells are
    adjacent if both coordinates differ by at most 1, and a region is a connected component.
    """
    require_positive(tile=tile)
    singletons = cells.selectExpr("*", "x AS root_x", "y AS root_y")
    labelled = materialize(
        _update_roots(_merge_regions_in_tiles(singletons, keys, tile))
    )
    while tile < 2**63:
        border_cells = labelled.where(_on_border(tile)).select(
            *keys, "x", "y", *_ROOT_COLUMNS
        )
        if border_cells.isEmpty():
            break
        tile *= _TILE_GROWTH_FACTOR
        root_updates = (
            _merge_regions_in_tiles(border_cells, keys, tile).drop("x", "y").distinct()
        )
        labelled = materialize(
            _update_roots(labelled.join(root_updates, [*keys, *_ROOT_COLUMNS], "left"))
        )
    return labelled.select(*cells.columns, *_ROOT_COLUMNS)


def _tile_index(axis: str, tile: int, offset: int = 0) -> Column:
    """Return the tile index along ``axis``.

    The division truncates toward zero, so a large enough tile covers both sides of zero.
    """
    return F.expr(f"({as_decimal(axis)} + {offset}) div {tile}")


def _on_border(tile: int) -> Column:
    on_x_border, on_y_border = (
        _tile_index(axis, tile, -1) != _tile_index(axis, tile, 1) for axis in "xy"
    )
    return on_x_border | on_y_border


def _merge_regions_in_tiles(
    cells: DataFrame, keys: Sequence[str], tile: int
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in cells.dtypes)
    tiles = cells.groupBy(*keys, _tile_index("x", tile), _tile_index("y", tile))
    return tiles.applyInArrow(_find_new_roots, f"{schema}, new_x BIGINT, new_y BIGINT")


def _update_roots(cells: DataFrame) -> DataFrame:
    roots = {f"root_{axis}": F.coalesce(f"new_{axis}", f"root_{axis}") for axis in "xy"}
    return cells.withColumns(roots).drop("new_x", "new_y")


def _find_new_roots(cells: pa.Table) -> pa.Table:
    """Merge adjacent regions in one tile using union-find, keeping the smallest root."""
    x, y, root_x, root_y = (
        cells[name].to_pylist() for name in ("x", "y", *_ROOT_COLUMNS)
    )
    root_by_cell = dict(zip(zip(x, y), zip(root_x, root_y)))
    parent = {root: root for root in root_by_cell.values()}

    def find(root: Cell) -> Cell:
        while parent[root] != root:
            parent[root] = parent[parent[root]]
            root = parent[root]
        return root

    for (cell_x, cell_y), root in root_by_cell.items():
        for dx, dy in _PRECEDING_NEIGHBOUR_OFFSETS:
            if neighbour_root := root_by_cell.get((cell_x + dx, cell_y + dy)):
                min_root, max_root = sorted((find(root), find(neighbour_root)))
                parent[max_root] = min_root
    new_x, new_y = zip(*(find(root) for root in zip(root_x, root_y)))
    result = cells.append_column("new_x", pa.array(new_x, pa.int64()))
    return result.append_column("new_y", pa.array(new_y, pa.int64()))
