"""Reference queries in DuckDB SQL that define the expected results of the Spark jobs.

Each query is a file in the ``sql`` folder next to the code it tests. A ``{{name}}`` placeholder expands to the
named query as a subquery. Columns with arbitrary values, such as surrogate keys, are omitted.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def expected_sql(name: str, *other_packages: Path) -> str:
    """Load the reference query ``name`` and expand its placeholders. It expects views named after the tables."""
    (path,) = (
        path
        for package in (_PACKAGE, *other_packages)
        for path in package.glob(f"*/sql/{name}.sql")
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{expected_sql(match[1], *other_packages)})",
        path.read_text(),
    )
