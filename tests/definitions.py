"""Reference SQL definitions of the expected job outputs.

Each package stores them in its `sql` folder, one file per table or report. They are written for DuckDB, favouring
clarity over scalability, and serve as an independent implementation that the tests compare the Spark code against.
"""

from __future__ import annotations

import re
from pathlib import Path

import coursemart


class SqlDefinitions:
    """SQL definitions from the library and `extra_folders`. A definition shadows any source table of the same name."""

    def __init__(self, *extra_folders: Path):
        folders = (*Path(coursemart.__file__).parent.glob("*/sql"), *extra_folders)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for folder in folders
            for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a single query over the source tables for the definition `name`, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._in_order(name, {})
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _in_order(self, name: str, resolved: dict[str, None]) -> dict[str, None]:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name]):
            if dependency in self and dependency not in resolved:
                self._in_order(dependency, resolved)
        resolved[name] = None
        return resolved
