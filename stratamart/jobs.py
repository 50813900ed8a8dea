"""Registry of the jobs that run on a directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "stratamart.plans.queries",
    "stratamart.plans.rule_previews",
    "stratamart.quality.queries",
    "stratamart.incremental.queries",
    "stratamart.streaming.queries",
    "stratamart.reports.queries",
    "stratamart.matching.queries",
    "stratamart.learning.queries",
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions by name. Each takes a session and a directory."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }
