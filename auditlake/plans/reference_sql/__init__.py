"""DuckDB statements of what the audit jobs compute, written independently of the Spark code.

Each ``<query>.sql`` file is the final SELECT of one job; it runs after the
shared common table expressions of ``audit_chain.sql`` and
``audit_outputs.sql``. The raw tables must be registered as views under their
own names (``access_log``, ``user_profiles``, ``analyst_labels``,
``model_replies``) in a session whose time zone is UTC. The tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ("audit_chain.sql", "audit_outputs.sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_query(name: str) -> str:
    """Full DuckDB SQL of one job: the shared CTEs plus its final SELECT."""
    ctes = ",\n".join(_strip_comments((_HERE / f).read_text()).strip() for f in _SHARED)
    final = _strip_comments((_HERE / f"{name}.sql").read_text()).strip()
    return f"WITH {ctes}\n{final}"


def reference_queries() -> dict:
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.name not in _SHARED)
    return {name: reference_query(name) for name in names}
