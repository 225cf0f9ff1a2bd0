"""The catalogue of runnable jobs, by name. Each takes ``(spark, data_dir)``
plus the optional keyword arguments of its module (``out_dir`` among them)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cairn.plans import catalogue, listening, matrices, ratios, retail, search, store, text, vectors
from cairn.streaming import points, posts, topics

_MODULES = (listening, retail, search, text, catalogue, store, vectors, matrices, ratios, posts, points, topics)


def _public(module) -> dict[str, Callable[..., DataFrame]]:
    out = {}
    for name in dir(module):
        fn = getattr(module, name)
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values()) if inspect.isfunction(fn) else []
        runnable = all(p.default is not p.empty for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "data_dir"] and runnable:
            out[name] = fn
    return out


JOBS: dict[str, Callable[..., DataFrame]] = {}
for _m in _MODULES:
    JOBS.update(_public(_m))
