"""Reference implementations of the jobs in DuckDB SQL. Tests compare each job's output with its query's.

Each file is named after its job and reads views named after the tables. An ``{{other}}`` placeholder
expands to the statement in ``other.sql`` as a subquery.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL file."""
    return (files(__name__) / f"{name}.sql").is_file()
