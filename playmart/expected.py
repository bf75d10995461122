"""DuckDB reference queries that define the expected job results. They are not designed to scale.

Queries are stored one per file in each package's ``sql`` directory, and the tests compare job output
against them. A ``$name`` placeholder expands to the query in ``name.sql``.
"""

from pathlib import Path
from string import Template


def expected_sql() -> dict[str, str]:
    """Return all reference queries keyed by name, with placeholders expanded recursively."""
    templates = {
        path.stem: Template(path.read_text("utf-8"))
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {
                dependency: expand(dependency)
                for dependency in template.get_identifiers()
            }
        )

    return {name: expand(name) for name in templates}
