"""Registry of all jobs that take a SparkSession and a data folder, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import jobs as analytics
from tallyhouse.dashboard import jobs as dashboard
from tallyhouse.models import jobs as models
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (plans, quality, dashboard, analytics, models, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the job's docstring, which describes its purpose and output."""
    return inspect.getdoc(JOBS[name])


def get_job_summary(name: str) -> str:
    """Return the first line of the job's description."""
    return get_job_description(name).splitlines()[0]
