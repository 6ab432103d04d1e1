"""Job registry and reference SQL lookup."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from lendlake import streaming
from lendlake.plans import (
    audits,
    circulation,
    insights,
    loading,
    maintenance,
    models,
    networks,
    reports,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    maintenance,
    circulation,
    reports,
    audits,
    insights,
    networks,
    models,
    streaming,
)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default parameters, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
