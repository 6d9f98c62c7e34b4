"""Small builders for Spark SQL expression text used across the package."""

from __future__ import annotations


def bind(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and refer to it as ``name`` inside ``body``.

    Spark re-evaluates an expression each time it appears inside a lambda, so a
    value used several times is wrapped in a one-element array and unwrapped by a
    ``transform`` whose lambda variable is ``name``.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def nonempty_sequence(n: str) -> str:
    """``sequence(1, n)`` that is a single dummy step instead of ``[1, 0]`` when n < 1."""
    return f"sequence(1, greatest({n}, 1))"


def count_entries(arr: str) -> str:
    """Run lengths of the sorted array ``arr``: ``array<struct<k, c:int>>`` in key order."""
    return bind(
        f"sort_array({arr})",
        "SRT",
        bind(
            "filter(transform(SRT, (x, i) -> IF(i = 0 OR SRT[i - 1] <> x, i, -1)), i -> i >= 0)",
            "ST",
            "transform(ST, (s, j) -> named_struct('k', SRT[s], "
            "'c', coalesce(get(ST, j + 1), size(SRT)) - s))",
        ),
    )


def count_map(arr: str) -> str:
    """Map from each distinct element of ``arr`` to its number of occurrences, as double."""
    return (
        f"map_from_entries(transform({count_entries(arr)}, "
        "e -> named_struct('k', e.k, 'v', cast(e.c AS double))))"
    )


def keep_where(df, condition):
    """Rows of ``df`` where ``condition`` holds, filtered where the condition is computed.

    A plain ``where`` on a computed column is pushed below the projection that
    computes it, substituting the (possibly very large) expression into the
    filter; over a chain of stages that copies each stage's expression many
    times.  Exploding a zero- or one-element array is a generator the filter is
    not pushed through, so every stage is still evaluated once per row.
    """
    from pyspark.sql import functions as F

    names = df.columns
    packed = F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in names])))
    return df.select(F.explode(packed).alias("__ms_row")).select(
        *[F.col("__ms_row").getField(c).alias(c) for c in names]
    )


def barrier(df):
    """``df`` unchanged, behind a generator that filters are never pushed through.

    Used after expensive per-row stages: an inferred or user filter on their
    output then runs on the computed column instead of recomputing the stage
    inside the filter.
    """
    from pyspark.sql import functions as F

    names = df.columns
    packed = F.array(F.struct(*[F.col(f"`{c}`") for c in names]))
    return df.select(F.explode(packed).alias("__ms_row")).select(
        *[F.col("__ms_row").getField(c).alias(c) for c in names]
    )
