"""Every end-to-end job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from survrate.plans import layout_jobs, rating_jobs, survey_jobs
from survrate.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Job]:
    return {
        name: fn for name, fn in vars(module).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
        and name not in {"layout_rows"}
    }


def jobs() -> dict[str, Job]:
    """Job name -> ``job(spark, folder)``."""
    out: dict[str, Job] = {}
    for module in (survey_jobs, layout_jobs, rating_jobs, stream_jobs):
        out.update(_public(module))
    return dict(sorted(out.items()))
