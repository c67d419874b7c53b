"""Numeric column expressions. All of them run in the JVM, with or without ANSI mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    exp,
    expr,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

# Sums over vectors up to this width are unrolled so Spark can use codegen; wider vectors use aggregate().
_MAX_UNROLLED_WIDTH = 64


def sql_double(value: float) -> str:
    """Return a SQL expression for the exact double value, including NaN and infinities."""
    return f"double('{float(value)!r}')"


def sql_doubles(values: Sequence[float]) -> str:
    """Return SQL for a non-empty array of exact doubles. A single literal keeps parsing fast for long arrays."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    predicate = " AND ".join(
        f"abs(double(`{column}`)) < double('inf')" for column in columns
    )
    return expr(f"coalesce({predicate}, false)")


def is_finite_vector(column: str, width: int | None = None) -> Column:
    """Check that an array has no null, NaN or infinite elements, and that its length is ``width``, if given."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    predicates = [
        f"NOT array_contains(`{column}`, float('{value}'))"
        for value in ("nan", "inf", "-inf")
    ]
    if width is not None:
        predicates.insert(0, f"size(`{column}`) = {width}")
    return expr(f"coalesce({' AND '.join(predicates)}, false)")


def sigmoid(score: Column) -> Column:
    """Convert a score to a probability with the logistic function."""
    return 1 / (1 + exp(-score))


def _sum_over_vector(
    column: str, template: str, **constants: Sequence[float]
) -> Column:
    """Sum a SQL ``template`` over an array. ``{x}`` is the element and ``{name}`` is that constant's matching value."""
    width = min(map(len, constants.values()))
    if width <= _MAX_UNROLLED_WIDTH:
        terms = (
            template.format(
                x=f"get(`{column}`, {i})",
                **{name: sql_double(vec[i]) for name, vec in constants.items()},
            )
            for i in range(width)
        )
        return expr(" + ".join(terms))
    elements = {name: f"{sql_doubles(vec)}[i]" for name, vec in constants.items()}
    body = template.format(x=f"get(`{column}`, i)", **elements)
    return expr(
        f"aggregate(sequence(0, {width - 1}), 0D, (total, i) -> total + {body})"
    )


def projection(column: str, axis: Sequence[float], origin: Sequence[float]) -> Column:
    """Subtract ``origin`` from an array column and return the dot product with ``axis``."""
    return _sum_over_vector(
        column, "({x} - {origin}) * {axis}", axis=axis, origin=origin
    )


def squared_distance(column: str, point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from an array column to a fixed point."""
    return _sum_over_vector(column, "pow({x} - {point}, 2)", point=point)


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash that depends only on the seed and keys, never on partitioning or retries."""
    return xxhash64(lit(seed), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *keys), 12) + 0.5) / float(2**52)


def seeded_normal(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(seeded_uniform(seed, lit("radius"), *keys)))
    return radius * cos(2 * math.pi * seeded_uniform(seed, lit("angle"), *keys))
