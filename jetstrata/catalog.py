"""Registry of jobs by name, used by the CLI and by tests that cover all jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jetstrata import streaming
from jetstrata.plans import (
    bronze,
    departures,
    estimates,
    gold,
    models,
    network,
    quality,
    silver,
)

JOB_MODULES = (
    bronze,
    silver,
    quality,
    gold,
    departures,
    network,
    estimates,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
