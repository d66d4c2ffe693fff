"""Job discovery. A job is a public function in a job package whose first parameters are ``spark, data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from leadloom import audits, models, plans, reports, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, audits, reports, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
