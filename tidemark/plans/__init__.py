"""Jobs: each function takes ``(spark, root, **parameters)`` and returns a DataFrame.

``root`` is the folder holding the landed tables.  Reference SQL for a job, where
one can state its result, sits beside the job as ``<job>.sql`` and is loaded
with :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """SQL text of job ``name``, with ``{{part}}`` includes of shared parts expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        part = text[start + 2:end].strip()
        text = text[:start] + (SQL_DIR / f"{part}.sql").read_text().strip() + text[end + 2:]
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
