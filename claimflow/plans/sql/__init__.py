"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the result it computes and reads the source tables as
views under their table names.  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose final table equals another job's result.
SAME_RESULT = {
}


def reference_sql(name: str) -> str:
    name = SAME_RESULT.get(name, name)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    files = [p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(files + [n for n, same in SAME_RESULT.items() if same in files])
