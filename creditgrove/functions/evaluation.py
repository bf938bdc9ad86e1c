"""Helpers that control how Spark evaluates an expression without changing its result."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def large_array(exprs: Iterable[str]) -> Column:
    """Build an array of large SQL expressions that Spark compiles into many small methods.

    Whole-stage codegen would fuse them into one method that is too large to JIT-compile and therefore many times
    slower. Projections containing a lambda are excluded from whole-stage codegen, so a no-op ``filter`` is appended.
    """
    return F.expr(f"concat(array({', '.join(exprs)}), filter(array(), item -> true))")
