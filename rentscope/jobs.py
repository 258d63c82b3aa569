"""The catalogue of jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope.plans import adverts, checks, geocoding, long_term, markets, models, shapes, short_term, sketches, topic
from rentscope.streaming import current, landing, windows

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (markets, long_term, short_term, geocoding, shapes, checks, sketches, models, adverts, topic,
            landing, current, windows)


def catalogue() -> dict[str, Job]:
    """Every public job: functions of (spark, source_dir) returning a DataFrame."""
    import inspect

    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and fn.__annotations__.get("return") in ("DataFrame", DataFrame):
                found[name] = fn
    return found
