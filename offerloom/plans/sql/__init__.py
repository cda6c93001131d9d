"""Brute-force reference implementations of the jobs in DuckDB SQL, independent of Spark.

``<job>.sql`` is the query for the job of that name and reads views named after the input tables.
``$name`` is a placeholder for another statement, from this directory or from ``parts``. A fragment
in ``parts`` may depend on tables defined by the enclosing statement, as noted on its first line.

The default-risk model cannot be fitted in SQL, so the statements in ``given_risk`` read its
predictions from a ``default_probability`` table and implement the remaining logic.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def list_sql_jobs(given_risk: bool = False) -> list[str]:
    """List the jobs fully implemented in SQL or, if ``given_risk``, those needing risk scores."""
    directory = _SQL_DIR / "given_risk" if given_risk else _SQL_DIR
    return sorted(path.stem for path in directory.glob("*.sql"))


def render_statement(name: str) -> str:
    """Return the SQL statement ``name`` with all placeholders substituted recursively."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {part: render_statement(part) for part in template.get_identifiers()}
    )
