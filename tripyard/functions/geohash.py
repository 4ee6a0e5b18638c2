"""Arithmetic geohash encoding, decoding and neighbour lookup.

Geohashes of a given length form a regular grid. A cell is identified either by its grid column and
row (``x`` eastwards from the antimeridian, ``y`` northwards from the south pole), which suits
neighbour lookups, or by its geohash string. Arguments are column names; each function returns one
SQL expression that stays inside whole-stage code generation.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-character geohash cells, about 5 km across, determine which trips count as similar.
GRID_LENGTH = 5

# The standard geohash alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def column_count(length: int = GRID_LENGTH) -> int:
    """Return the number of cells from west to east."""
    return 1 << (5 * length + 1) // 2


def row_count(length: int = GRID_LENGTH) -> int:
    """Return the number of cells from south to north."""
    return 1 << 5 * length // 2


def cell_x(lon: str, length: int = GRID_LENGTH) -> Column:
    """Return the grid column for a longitude of type double.

    Boundary values belong to the eastern cell. Out-of-range values wrap: 190 becomes -170.
    """
    num_columns = column_count(length)
    wrapped = f"(floor({lon} / {360 / num_columns!r}D) + {num_columns // 2}) & {num_columns - 1}"
    return F.expr(f"int(if({lon} = 180, {num_columns - 1}, {wrapped}))")


def cell_y(lat: str, length: int = GRID_LENGTH) -> Column:
    """Return the grid row for a latitude of type double.

    Boundary values belong to the northern cell. Out-of-range values are reflected: 95 becomes 85.
    """
    num_rows = row_count(length)
    reflected = f"if(abs({lat}) <= 90, {lat}, 90 - abs(pmod({lat} + 90, 360) - 180))"
    return F.expr(
        f"int(least(floor({reflected} / {180 / num_rows!r}D) + {num_rows // 2}, {num_rows - 1}))"
    )


def encode_geohash(x: str, y: str, length: int = GRID_LENGTH) -> Column:
    """Encode a grid column and row as a geohash.

    The result is never null (a missing position gives the empty string). Spark would otherwise
    evaluate it a second time for a null check before every join on a cell.
    """
    characters = [
        f"get(split('{digit.layout}', ''),"
        f" ({x} >> {digit.x_shift} & {(1 << digit.x_bits) - 1}) << {digit.y_bits}"
        f" | ({y} >> {digit.y_shift} & {(1 << digit.y_bits) - 1}))"
        for digit in _iter_digits(length)
    ]
    return F.expr(f"concat_ws('', {', '.join(characters)})")


def decode_geohash(geohash: str, length: int = GRID_LENGTH) -> tuple[Column, Column]:
    """Decode a geohash into its grid column and row."""
    x_terms, y_terms = [], []
    for position, digit in enumerate(_iter_digits(length), start=1):
        index = f"(instr('{digit.layout}', substr({geohash}, {position}, 1)) - 1)"
        x_terms.append(f"({index} >> {digit.y_bits} << {digit.x_shift})")
        y_terms.append(f"(({index} & {(1 << digit.y_bits) - 1}) << {digit.y_shift})")
    return F.expr(" | ".join(x_terms)), F.expr(" | ".join(y_terms))


def pack_cell_id(x: Column, y: Column, length: int = GRID_LENGTH) -> Column:
    """Pack a grid column and row into one integer cell id, the cheapest form to shuffle."""
    return y.cast("long") * column_count(length) + x


def neighbourhood_cell_ids(cell_id: str, length: int = GRID_LENGTH) -> Column:
    """Return the ids of a cell and its neighbours. Wraps at the antimeridian, but not the poles."""
    num_columns = column_count(length)
    neighbours = [
        f"({cell_id} div {num_columns} + {dy}) * {num_columns} + pmod({cell_id} + {dx}, {num_columns})"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    return F.expr(
        f"CASE {cell_id} div {num_columns}"
        f" WHEN 0 THEN array({', '.join(neighbours[3:])})"
        f" WHEN {row_count(length) - 1} THEN array({', '.join(neighbours[:6])})"
        f" ELSE array({', '.join(neighbours)}) END"
    )


class _GeohashDigit(NamedTuple):
    """Bit layout of one geohash character, which subdivides the cell identified by its prefix."""

    x_bits: int
    y_bits: int
    x_shift: int
    y_shift: int
    layout: str


def _iter_digits(length: int) -> Iterator[_GeohashDigit]:
    """Yield each character's bit layout, alternating between 8x4 and 4x8 subdivisions.

    ``layout`` lists the subcell characters in column-major order, which avoids interleaving bits
    for every row.
    """
    x_shift = (5 * length + 1) // 2
    y_shift = 5 * length // 2
    for position in range(length):
        x_start, y_start = (0, 1) if position % 2 == 0 else (1, 0)
        x_bits, y_bits = 3 - x_start, 3 - y_start
        x_shift = x_shift - x_bits
        y_shift = y_shift - y_bits
        bits = {character: f"{value:05b}" for value, character in enumerate(ALPHABET)}
        layout = sorted(
            ALPHABET, key=lambda c: (bits[c][x_start::2], bits[c][y_start::2])
        )
        yield _GeohashDigit(x_bits, y_bits, x_shift, y_shift, "".join(layout))
