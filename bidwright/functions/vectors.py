"""Arithmetic on interest vectors, which are arrays of `DIMENSIONS` doubles.

The functions take column names and unroll their expressions over the dimensions. Unlike `zip_with` and
`aggregate`, unrolled expressions support whole-stage codegen and partial aggregation before a shuffle.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 10


def _join_per_dimension(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(i=i) for i in range(DIMENSIONS))


def vector_sum(vec: str = "vec", weight: str | None = None) -> Column:
    """Aggregate function: return the element-wise sum, optionally weighted by `weight`."""
    term = f"{vec}[{{i}}] * {weight}" if weight else f"{vec}[{{i}}]"
    return F.expr(f"array({_join_per_dimension(f'sum({term})')})")


def vector_mean(vec: str = "vec", weight: str | None = None) -> Column:
    """Aggregate function: return the element-wise mean, optionally weighted by `weight`."""
    mean = (
        f"sum({vec}[{{i}}] * {weight}) / sum({weight})"
        if weight
        else f"avg({vec}[{{i}}])"
    )
    return F.expr(f"array({_join_per_dimension(mean)})")


def is_vector(vec: str) -> Column:
    """Check whether the array contains exactly `DIMENSIONS` finite numbers. Never returns null."""
    all_finite = _join_per_dimension(f"abs(get({vec}, {{i}})) < double('inf')", " AND ")
    return F.expr(f"(size({vec}) = {DIMENSIONS} AND {all_finite}) IS TRUE")


def is_nonzero(vec: str = "vec") -> Column:
    """Check whether the vector has any non-zero component."""
    return F.expr(_join_per_dimension(f"get({vec}, {{i}}) != 0", " OR "))


def dot(left: str, right: str) -> Column:
    """Return the dot product of two vectors."""
    return F.expr(_join_per_dimension(f"{left}[{{i}}] * {right}[{{i}}]", " + "))


def norm(vec: str = "vec") -> Column:
    """Return the L2 norm, falling back to the slower `hypot` when squares would overflow or underflow."""
    sum_squares = _join_per_dimension(f"{vec}[{{i}}] * {vec}[{{i}}]", " + ")
    stable_norm = reduce(
        lambda acc, i: f"hypot({acc}, {vec}[{i}])", range(DIMENSIONS), "0"
    )
    return F.expr(
        f"if({sum_squares} BETWEEN 1e-280 AND 1e280, sqrt({sum_squares}), {stable_norm})"
    )


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(
        F.expr(_join_per_dimension(f"pow({left}[{{i}}] - {right}[{{i}}], 2)", " + "))
    )


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is zero or null.

    When products would overflow or underflow, each vector is first divided by its largest absolute component.
    """

    def build_cosine_sql(a: str, b: str) -> str:
        ab, aa, bb = (
            _join_per_dimension(f"({x}) * ({y})", " + ")
            for x, y in ((a, b), (a, a), (b, b))
        )
        return f"try_divide({ab}, sqrt({aa}) * sqrt({bb}))"

    max_abs = {
        vec: f"greatest(array_max({vec}), -array_min({vec}))" for vec in (left, right)
    }
    in_safe_range = " AND ".join(
        f"{magnitude} BETWEEN 1e-100 AND 1e100" for magnitude in max_abs.values()
    )
    scaled = (f"try_divide({vec}[{{i}}], {max_abs[vec]})" for vec in (left, right))
    return F.expr(
        f"if({in_safe_range}, {build_cosine_sql(left + '[{i}]', right + '[{i}]')}, {build_cosine_sql(*scaled)})"
    )


def divide_vector(vec: str, divisor: str) -> Column:
    """Divide each component of the vector by the column `divisor`."""
    return F.expr(f"array({_join_per_dimension(f'{vec}[{{i}}] / {divisor}')})")


def direction_key(vec: str, length: str) -> Column:
    """Return a grouping key shared by non-zero vectors with the same direction, to 14 decimal places."""
    return F.expr(
        f"array({_join_per_dimension(f'bigint(rint({vec}[{{i}}] / {length} * 1e14))')})"
    )
