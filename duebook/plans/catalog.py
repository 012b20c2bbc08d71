"""Registry of all batch jobs and steps, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from duebook.plans import (
    consolidated,
    controls,
    daily,
    forecasts,
    gold,
    history,
    ingestion,
    live,
    portfolio,
    receivables,
    recovery,
    reports,
    sharing,
)
from duebook.plans.steps import debt, files, receivables, sales

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


JOBS = {
    **_discover_jobs(
        daily, consolidated, receivables, reports, ingestion, sharing, history
    ),
    **_discover_jobs(portfolio, recovery, controls, gold, forecasts, live),
}
STEPS = _discover_jobs(sales, debt, receivables, files)
