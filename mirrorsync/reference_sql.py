"""Reference SQL for the jobs, in DuckDB's dialect.

A job may have a ``<job name>.sql`` file beside the module that implements
it, stating what the job returns over the input tables registered as views
under their own names.  The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the package."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_ROOT.rglob("*.sql"))
    }
