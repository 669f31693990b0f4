"""Reference SQL (DuckDB dialect) stating what a deterministic query returns.

Each ``NAME.sql`` file lives beside the module that computes NAME. It reads the CRM tables
as views named after them and uses the jobs' default window (2025-01-01 to 2026-06-30).
The tests run the job and the SQL over the same data and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("revpulse.operators", "revpulse.plans", "revpulse.sources")


def reference_sql(name: str) -> str:
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(f"no reference SQL for {name!r}")


def available() -> dict[str, str]:
    out = {}
    for pkg in _PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p.read_text()
    return dict(sorted(out.items()))
