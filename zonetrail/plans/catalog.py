"""Catalog of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonetrail.plans import (
    estimates,
    graphs,
    history,
    ingestion,
    learning,
    planning,
    reporting,
    signals,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        planning,
        ingestion,
        reporting,
        history,
        signals,
        graphs,
        estimates,
        learning,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_output(name: str) -> bool:
    """Return whether a job writes its own tables, as indicated by an ``output`` parameter."""
    return "output" in inspect.signature(JOBS[name]).parameters
