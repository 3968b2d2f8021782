"""Column expressions shared by batch and streaming jobs.

Every rule here is a plain ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation and can be used in ``select``, ``agg`` or a streaming query.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def reuse_per_context(fn):
    """Build a rule's Column expressions once per Spark context and reuse them.

    A Column is an immutable expression tree that names its inputs and is bound to no
    DataFrame, so the same object serves every job of an application. Building one costs
    a call into the JVM per operator, which adds up for rules with dozens of operators.
    Arguments must be hashable (names, numbers, flags).
    """
    @functools.wraps(fn)
    def wrapper(*args):
        context = SparkContext._active_spark_context
        if context is None:
            return fn(*args)
        store = context.__dict__.setdefault("_trafficscope_expressions", {})
        key = (fn.__module__, fn.__qualname__, args)
        if key not in store:
            store[key] = fn(*args)
        return store[key]

    return wrapper
