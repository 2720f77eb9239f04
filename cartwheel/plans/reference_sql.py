"""DuckDB SQL stating what the dataset queries return.

Each ``sql/<name>.sql`` file is a statement over the dataset tables
registered as views under their names.  The SQL is written from the
semantics of each query, independently of the Spark code, and serves as its
test oracle.
"""

from __future__ import annotations

from importlib import resources

# Statements that state a bound rather than the exact result of the query
# of the same purpose; tests use them with a tolerance.
BOUNDS = {"exact_daily_active_users"}


def sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name to SQL, for every query whose result SQL states exactly."""
    return {name: load_sql(name) for name in sql_names() if name not in BOUNDS}
