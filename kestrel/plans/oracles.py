"""Reference SQL for jobs whose result SQL can state, one ``.sql`` file per job.

Each file is written for DuckDB over the stored tables registered as views under
their table names, and states the job's whole result independently of the Spark
code; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
