"""DuckDB statements that state independently what each job returns.

They run over the same tables registered as views under their names. A
statement may start from the shared cleaning steps in ``sql/_base.sql`` by
writing ``WITH {base}``, and reuse the other fragments below; tests compare every job with its statement.
"""

from __future__ import annotations

from importlib import resources

# Shared fragments a statement may include: the cleaning steps, the
# recursive indicators over a CTE named ``series``, and the feature table.
FRAGMENTS = {"{base}": "_base.sql", "{recur}": "_recur.sql", "{features}": "_features.sql"}


def _folder():
    return resources.files("barforge.plans").joinpath("sql")


def oracle_query(name: str) -> str:
    """The full DuckDB statement of one job, with the shared steps filled in."""
    text = _folder().joinpath(f"{name}.sql").read_text()
    for mark, fragment in FRAGMENTS.items():
        text = text.replace(mark, _folder().joinpath(fragment).read_text().strip())
    return text


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job that has one."""
    names = sorted(e.name[:-4] for e in _folder().iterdir()
                   if e.name.endswith(".sql") and not e.name.startswith("_"))
    return {n: oracle_query(n) for n in names}
