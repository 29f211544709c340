"""Jobs: functions of ``(spark, data_dir)`` that read the tables of a folder and
return a DataFrame. Parameters beyond those two have documented defaults."""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = ("customers", "analytics", "quality", "reports", "models", "segments", "lifetime", "ingest", "live",)


def find_job(name: str) -> Callable:
    """The job function called ``name`` in any jobs module."""
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"{__name__}.{mod_name}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
