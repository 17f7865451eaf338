"""Reference SQL implementations that the queries are tested against.

Each query's SQL is in a file of the same name, in the ``sql`` folder next to its code. It targets
DuckDB over the captured tables and favours clarity over scalability. ``{{package/name}}`` includes
another such file as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def _expand_includes(sql_path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_includes(_PACKAGE_DIR / match[1] / 'sql' / f'{match[2]}.sql')})"

    return _INCLUDE_PATTERN.sub(render_subquery, sql_path.read_text(encoding="utf-8"))


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none (estimates, fitted models)."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(sql_path) if sql_path.exists() else None
