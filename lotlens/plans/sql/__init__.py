"""Reference SQL for the reports, written independently of the DataFrame code.

Each ``<name>.sql`` states in plain SQL what the job of the same name returns with its
default parameters, over the tables registered as views under their own names. The
test suite runs these in DuckDB and compares the results with the Spark jobs.
"""

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
