"""Loader for the DuckDB SQL that states what a job returns.

Each job with a fixed result has a `<job>.sql` file beside its module.  The
SQL reads the stored tables under their own names; `/*@clean*/` stands for
the shared cleaned-observation CTEs of `observations_clean.sql`.
"""

from importlib import resources

_MARK = "/*@clean*/"


def load_sql(package: str, name: str) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    if _MARK in text:
        shared = resources.files("slotcast.plans").joinpath("observations_clean.sql").read_text()
        text = text.replace(_MARK, shared + ",")
    return text


def available_sql(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql") and p.name != "observations_clean.sql")
