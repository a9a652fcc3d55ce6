"""DuckDB reference queries for the jobs, stored in ``sql`` folders next to the job code.

The queries favor clarity over scalability and give the tests independent expected results.
A query can include another as a subquery with a ``${name}`` placeholder.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def crosscheck_sql(name: str) -> str:
    """Render the named reference query, which reads from views named after the input tables."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{crosscheck_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
