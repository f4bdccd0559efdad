"""Composed jobs: ingestion, recovery and finality plans, and one job per query."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns (``<name>.sql`` beside the jobs)."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
