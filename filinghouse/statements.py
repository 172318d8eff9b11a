"""Reference SQL for the queries, which the tests run on DuckDB to get expected results.

Each package keeps its statements in a ``sql`` directory. A ``$name`` placeholder expands to
the statement of that name, so that shared definitions such as a filing are written once.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


@cache
def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: statement(ref) for ref in template.get_identifiers()}
    )
