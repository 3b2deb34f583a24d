"""Reusing column expressions that depend only on constants."""

from __future__ import annotations


def per_jvm(build):
    """Build an expression once per Spark JVM and reuse it.

    Expressions that depend only on the event contract and column names are
    the same for every DataFrame; building them costs thousands of gateway
    calls, so they are kept per JVM (the gateway outlives any one context).
    """
    cache: dict = {}

    def cached(*args):
        from pyspark import SparkContext

        key = (id(SparkContext._gateway), args)
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    cached.__doc__ = build.__doc__
    cached.__name__ = build.__name__
    return cached
