"""Linear algebra on array columns and small matrices of column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Matrix = list[list[Column]]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def dot(x: Column, y: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(x, y, lambda a, b: a * b))


def invert_matrix(matrix: Matrix) -> Matrix:
    """Invert a small matrix (up to about 4x4) using cofactors. Entries are null if it is singular."""
    determinant = _determinant(matrix)
    indices = range(len(matrix))
    return [
        [
            F.try_divide(_cofactor(matrix, column, row), determinant)
            for column in indices
        ]
        for row in indices
    ]


def _determinant(matrix: Matrix) -> Column:
    if len(matrix) <= 1:
        return matrix[0][0] if matrix else F.lit(1.0)
    return sum(
        entry * _cofactor(matrix, 0, column) for column, entry in enumerate(matrix[0])
    )


def _cofactor(matrix: Matrix, row: int, column: int) -> Column:
    minor = [
        entries[:column] + entries[column + 1 :]
        for entries in matrix[:row] + matrix[row + 1 :]
    ]
    return -_determinant(minor) if (row + column) % 2 else _determinant(minor)
