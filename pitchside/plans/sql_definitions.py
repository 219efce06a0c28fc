"""Standalone SQL equivalents of the queries."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


def load_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load every ``.sql`` file in this package and ``extra_folders``, keyed by file stem.

    Each statement's dependencies are prepended as CTEs.
    """
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    return {
        name: _build_standalone_query(name, sql_by_name) for name in sorted(sql_by_name)
    }


def _build_standalone_query(name: str, sql_by_name: Mapping[str, str]) -> str:
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(_iter_dependencies(name, sql_by_name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _iter_dependencies(name: str, sql_by_name: Mapping[str, str]) -> Iterator[str]:
    for source in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name]):
        if source in sql_by_name and source != name:
            yield from _iter_dependencies(source, sql_by_name)
    yield name
