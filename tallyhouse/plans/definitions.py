"""Reference SQL queries, written for DuckDB and used to test job output.

A job's query is the ``.sql`` file named after the job, in the same directory as its module. Each
``{{name}}`` placeholder is replaced with the shared view defined in this package's ``name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent


def load_sql_definition(job: Callable) -> str | None:
    """Load the reference SQL for ``job`` with its default arguments, or return None if absent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _inline_views(sql_path) if sql_path.exists() else None


def _inline_views(sql_path: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_inline_views(_SHARED_VIEWS_DIR / (match[1] + '.sql'))})",
        sql_path.read_text(encoding="utf-8"),
    )
