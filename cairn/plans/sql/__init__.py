"""Reference SQL (DuckDB dialect) stating what each analysis returns.

The files state each result in the most direct SQL form (outer joins with
HAVING, self-joins, correlated subqueries), independently of the Spark plans,
over the input tables registered as views under their own names. Files whose
first line is ``-- over clean app tables`` continue the ``WITH`` clause of
``clean_app_tables.sql``, which restates the cleaning rules of the raw app
exports, so that they can refer to ``c_users``, ``c_photos`` and so on.
"""

from __future__ import annotations

from importlib.resources import files

_CLEAN_MARK = "-- over clean app tables"


def reference_sql(name: str) -> str:
    """The complete SQL text of reference query ``name``."""
    text = (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    if text.startswith(_CLEAN_MARK):
        prefix = (files(__package__) / "clean_app_tables.sql").read_text(encoding="utf-8")
        return prefix.rstrip() + "\n" + text
    return text
