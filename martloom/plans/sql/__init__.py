"""Reference SQL (DuckDB dialect) stating what several queries return.

Each query's file selects from shared CTE files, referenced as ``{name}`` and expanded
here; the feed tables are read under their own names. Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete SQL of one query, with its shared CTEs expanded."""
    def expand(text: str, seen: tuple[str, ...]) -> str:
        def sub(match: re.Match) -> str:
            part = match.group(1)
            if part in seen:
                raise ValueError(f"cyclic SQL include {part}")
            return expand(_text(part), seen + (part,))

        return _PLACEHOLDER.sub(sub, text)

    return expand(_text(name), (name,))
