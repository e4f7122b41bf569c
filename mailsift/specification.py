"""Reference queries that specify each job's expected output in plain DuckDB SQL over the input tables.

A job's query is in ``sql/<job>.sql`` next to its module. Each ``{name}`` placeholder expands to the shared definition
in ``plans/sql/shared/<name>.sql``. The queries train every model from scratch and share no optimisations with the
jobs, so they serve as an independent test oracle.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Approximate and iterative jobs do not."""
    return _get_sql_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Load a job's reference query with all includes expanded."""
    return _expand_sql_includes(_get_sql_path(job))


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _expand_sql_includes(path: Path) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: _expand_sql_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        path.read_text().strip(),
    )
