"""Euclidean distances from rows to a small set of centres."""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.numeric import double_sql

# Distance matrices are built in pieces of this many entries, which fit the processor's cache.
PIECE_SIZE = 65_536


def double_array(expressions: Iterable[str]) -> Column:
    """An array of SQL expressions that has the right type even if there are none."""
    return F.expr(f"cast(array({', '.join(expressions)}) AS array<double>)")


def squared_distances_to(centres: np.ndarray, columns: Sequence[str]) -> Column:
    """An array of the row's squared distance to each centre, computed in generated code."""
    return double_array(_squared_distance_sql(centre, columns) for centre in centres)


def distances_to(centres: np.ndarray, columns: Sequence[str]) -> Column:
    """An array of the row's distance to each centre, computed in generated code."""
    return double_array(
        f"sqrt({_squared_distance_sql(centre, columns)})" for centre in centres
    )


def _squared_distance_sql(centre: np.ndarray, columns: Sequence[str]) -> str:
    gaps = [f"(`{name}` - {double_sql(value)})" for name, value in zip(columns, centre)]
    return " + ".join(f"{gap} * {gap}" for gap in gaps)


def to_billionths(array: str, length: int) -> Column:
    """An array's values as whole billionths, so that those which agree to nine decimals tie."""
    return double_array(f"rint(`{array}`[{i}] * 1e9)" for i in range(length))


def array_argmin(values: Column) -> Column:
    """The position, from 0, of an array's first least value."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def array_argmax(values: Column) -> Column:
    """The position, from 0, of an array's first greatest value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def nearest_centre_index(centres: np.ndarray, columns: Sequence[str]) -> Column:
    """The position of the row's nearest centre, where there may be too many for generated code."""

    @F.pandas_udf("int")
    def nearest(rows: pd.DataFrame) -> pd.Series:
        points = rows.to_numpy(float)
        found = np.empty(len(points), np.int32)
        for piece in pieces(len(points), len(centres)):
            found[piece] = squared_distances(points[piece], centres).argmin(axis=1)
        return pd.Series(found)

    return nearest(F.struct(*columns))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of squared distances between two sets of rows; exactly 0 for equal rows."""
    result = np.zeros((len(left), len(right)))
    for ours, theirs in zip(left.T, np.ascontiguousarray(right.T)):
        gaps = ours[:, None] - theirs
        gaps *= gaps
        result += gaps
    return result


def distance_factors(
    points: np.ndarray, extra: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices such that one set's first times another's second gives squared distances.

    That product is several times faster than ``squared_distances``, but only right to about 1e-16
    of the points' squared lengths. A point's ``extra`` is added to all its squared distances.
    """
    lengths = np.einsum("ij,ij->i", points, points) + extra
    ones = np.ones(len(points))
    return np.column_stack([-2 * points, lengths, ones]), np.vstack(
        [points.T, ones, lengths]
    )


def pieces(n_rows: int, n_columns: int) -> list[slice]:
    """Row ranges that cut a matrix of this shape into pieces of about ``PIECE_SIZE`` entries."""
    step = max(1, PIECE_SIZE // max(1, n_columns))
    return [slice(start, start + step) for start in range(0, n_rows, step)]
