"""Memoization for the large column expressions used in nearly every plan."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Builder = TypeVar("Builder", bound=Callable)


def built_once(build: Builder) -> Builder:
    """Memoize the columns returned by `build`, keyed by its arguments and the active SparkContext.

    Each expression node costs several JVM calls, which adds up to seconds per streaming micro-batch.
    Columns are immutable, so sharing them is safe; callers must not mutate a returned list or dict.
    """
    cached_build = lru_cache(maxsize=16)(
        lambda _context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
