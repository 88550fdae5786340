"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file is named after the job it states and reads the landed tables as views named
``feed_pages``, ``commit_log``, ``chunk_checkpoints``, ``ingest_runs`` and
``event_store``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Every reference statement by job name."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
