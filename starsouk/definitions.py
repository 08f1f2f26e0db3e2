"""Reference implementations of the jobs in DuckDB SQL, used to verify them on small datasets.

Each ``<package>/sql/<name>.sql`` contains one query over the raw feeds and other SQL files, which
it references as tables. ``@name(column)`` expands to one of the scalar macros below. The SQL
is written for clarity and shares no code with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_STRIP = rf"regexp_replace(<x>, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([\w.]+)\)")
_SQL_MACROS = {
    "strip": _STRIP,
    "fold": f"lower({_STRIP})",
    "tidy": (
        f"array_to_string(list_transform(regexp_extract_all({_STRIP}, '[{_CASED}]+|[^{_CASED}]*'),"
        " lambda word: upper(word[1]) || lower(word[2:])), '')"
    ),
    "number": (
        r"CASE WHEN regexp_full_match(<x>, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
        " THEN try_cast(<x> AS DECIMAL(18, 6)) END"
    ),
    "iso_date": (
        r"CASE WHEN regexp_full_match(<x>, '\d{4}-\d\d?-\d\d?') AND <x> NOT LIKE '0000%'"
        " THEN try_strptime(<x>, '%Y-%m-%d')::DATE END"
    ),
    "percent_of_rows": "((20000 * sum(<x>) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)",
}


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _get_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    return [table for table in tables if table in _load_sql_files()]


def definition_names() -> list[str]:
    """Return the sorted names of all SQL files."""
    return sorted(_load_sql_files())


def render_definition(name: str) -> str:
    """Render a SQL file as a self-contained ``SELECT`` over views named after the raw feeds."""
    graph, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        graph[cte_name] = _get_dependencies(cte_name)
        pending += [table for table in graph[cte_name] if table not in graph]
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(graph).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].replace("<x>", match[2]), statement
    )
