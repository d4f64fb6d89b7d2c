"""DuckDB reference queries for the relational jobs, written for clarity rather than scale.

Each statement is stored in the ``sql`` folder next to its job and may select from the others by file name.
The tests compare job output against these queries.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folders = (
        files(f"priceproof.{package}") / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def list_statement_names() -> set[str]:
    """Return the names of all statements, including intermediate ones."""
    return set(_load_statements())


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with the statement's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[cte_name]
        ):
            if dependency in _load_statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_load_statements()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
