"""Hand-written SQL stating what several jobs return, for testing the jobs.

``plans/sql/finance_model.sql`` defines the staged tables, dimensions,
calendar and facts as common table expressions over the raw extracts; every
other ``.sql`` file, kept in the ``sql`` folder beside the job's own module
(``plans`` or ``streaming``), holds the remaining expressions and the final
SELECT of one job.  The SQL is written in a portable dialect (DuckDB runs it)
with the raw extracts registered as views under their table names.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

_PACKAGES = ("ledgerspark.plans", "ledgerspark.streaming")
_PRELUDE = "finance_model"


def _folder(pkg: str):
    return resources.files(pkg).joinpath("sql")


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    for pkg in _PACKAGES:
        path = _folder(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(f"no reference SQL named {name!r}")


def available() -> list[str]:
    names = []
    for pkg in _PACKAGES:
        folder = _folder(pkg)
        if folder.is_dir():
            names += [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _PRELUDE)


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``: the model prelude, then the job's own SQL."""
    prelude = "\n".join(line for line in _read(_PRELUDE).splitlines() if not line.startswith("--"))
    return f"WITH {prelude},\n{_read(name)}"
