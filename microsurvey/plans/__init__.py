"""The analyses and data-quality jobs, and their reference SQL.

Each ``*.sql`` file beside a job's module (here, in ``sources`` or in
``streaming``) states, in DuckDB SQL over the stored tables registered as
views under their names, what that job returns. The tests compare the Spark
jobs with them.
"""

from __future__ import annotations

from importlib import resources

# Packages whose folders hold reference SQL next to the jobs.
_SQL_PACKAGES = ("microsurvey.plans", "microsurvey.sources", "microsurvey.streaming")


def _sql_files() -> dict[str, object]:
    found = {}
    for package in _SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry
    return found


def reference_sql(name: str) -> str:
    """Text of the reference SQL of one job."""
    return _sql_files()[name].read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_sql_files())
