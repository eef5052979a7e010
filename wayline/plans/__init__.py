"""Whole jobs.  Each takes a SparkSession and the folder holding the input
tables (``line_feed``, ``legs``, ``route_rules``) and returns a DataFrame."""

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL stored beside the jobs as ``<name>.sql``; it states
    what a job returns and serves as a test oracle."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
