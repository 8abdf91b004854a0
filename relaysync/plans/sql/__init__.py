"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file computes the same rows as the job of that name, over the
input tables registered as views under their own names.  The test suite runs
both and compares them.  Jobs whose results are approximate, depend on file
times, or are defined by sequential batch application are checked against
brute-force versions in the tests instead.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    folder = resources.files(__name__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
