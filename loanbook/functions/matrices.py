"""Multiplication of small square matrices, stored in a column as arrays of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def multiply_vector_matrix(vector: Column, matrix: Column) -> Column:
    """Multiply a row vector by a matrix."""
    scaled = F.zip_with(
        vector, matrix, lambda weight, row: F.transform(row, lambda x: x * weight)
    )
    zeros = F.array_repeat(F.lit(0.0), F.size(vector))
    return F.aggregate(
        scaled, zeros, lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b)
    )


def multiply_vector_matrix_power(
    vector: Column, matrix: Column, exponent: Column
) -> Column:
    """Multiply a row vector by a matrix raised to the power `exponent`."""
    iterations = F.array_repeat(F.lit(0), exponent)
    return F.aggregate(
        iterations, vector, lambda acc, _: multiply_vector_matrix(acc, matrix)
    )


def square_matrix_repeatedly(matrix: Column, num_squarings: int) -> Column:
    """Raise a matrix to the power 2 ** `num_squarings`."""

    def square(acc: Column, _: Column) -> Column:
        return F.transform(acc, lambda row: multiply_vector_matrix(row, acc))

    return F.aggregate(F.array_repeat(F.lit(0), num_squarings), matrix, square)
