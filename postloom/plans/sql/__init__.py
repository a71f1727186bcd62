"""Reference implementations of the plans in DuckDB SQL over the input tables.

Tests compare each plan with the SQL file of the same name. The SQL favours readability over
scalability. `{{name}}` expands to the file `name.sql`, in this package or in `parts/`, and
`{{name(a, b)}}` also substitutes a and b for $1 and $2.
"""

import re
from importlib.resources import files

PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def load_statement(name: str) -> str:
    """Load the named SQL file and expand its placeholders."""
    statement_path, fragment_path = (
        files(__name__) / folder / f"{name}.sql" for folder in (".", "parts")
    )
    return expand_placeholders(
        (statement_path if statement_path.is_file() else fragment_path).read_text(
            encoding="utf-8"
        )
    )


def expand_placeholders(sql: str) -> str:
    """Recursively replace each placeholder in `sql` with the SQL it references."""

    def render_placeholder(match: re.Match) -> str:
        name, arguments = match.groups("")
        fragment = load_statement(name)
        for position, argument in enumerate(arguments.split(","), start=1):
            fragment = fragment.replace(f"${position}", argument.strip())
        return f"(\n{fragment})"

    return PLACEHOLDER_PATTERN.sub(render_placeholder, sql)
