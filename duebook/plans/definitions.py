"""Reference SQL implementations of each job, for DuckDB to run against the raw tables.

The queries in ``sql/`` favor obvious correctness over scalability, so they serve as an independent
check on the jobs. A query can select from another query by its file name.
"""

import re
from collections.abc import Sequence
from pathlib import Path
from string import Template

from duebook import settings
from duebook.functions.text import WHITE_SPACE
from duebook.models.training import default_cutoff

_SQL_DIRS = tuple(Path(__file__).parent / sql_dir for sql_dir in ("sql", "steps/sql"))
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(extra_dirs: Sequence[Path] = ()) -> dict[str, str]:
    """Return all queries by name, with dependencies as CTEs and the run date and salts filled in."""
    files = (
        file
        for sql_dir in (*_SQL_DIRS, *extra_dirs)
        for file in sorted(sql_dir.glob("*.sql"))
    )
    run_date = settings.resolve_run_date()
    params = {
        "white_space": f"({' || '.join(f'chr({ord(char)})' for char in WHITE_SPACE)})",
        "run_date": f"DATE '{run_date}'",
        "cutoff": f"DATE '{default_cutoff(run_date)}'",
        "salt": _quote_sql_literal(settings.resolve_salt()),
        "next_salt": _quote_sql_literal(
            settings.resolve_salt(variable=settings.NEXT_SALT_ENV_VAR)
        ),
    }
    queries = {
        file.stem: Template(file.read_text("utf-8")).substitute(params)
        for file in files
    }
    return {name: _build_query_with_ctes(name, queries) for name in queries}


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _build_query_with_ctes(name: str, queries: dict[str, str]) -> str:
    def resolve_dependencies(query_name: str) -> list[str]:
        refs = (
            ref
            for ref in _TABLE_REF_PATTERN.findall(queries[query_name])
            if ref in queries
        )
        return [*(dep for ref in refs for dep in resolve_dependencies(ref)), query_name]

    ctes = (
        f"{dep} AS (\n{queries[dep]})"
        for dep in dict.fromkeys(resolve_dependencies(name))
    )
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM {name}"
