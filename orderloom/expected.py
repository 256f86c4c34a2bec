"""Access to the DuckDB reference SQL that defines each query's expected result."""

from importlib import resources


def read_expected_sql(package: str, name: str) -> str:
    """Return the contents of ``orderloom/<package>/sql/<name>.sql``."""
    return (resources.files(f"orderloom.{package}") / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )
