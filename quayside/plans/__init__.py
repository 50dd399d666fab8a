"""Jobs: functions of (spark, data_dir) that read the stored tables and run one task.

Where a job's result can be stated in SQL, a DuckDB query of the same name
sits beside its code as ``<name>.sql``; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """SQL statements of job results, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
