"""Reference implementations of the queries in DuckDB SQL.

Each package stores them in its ``sql`` directory, one file per query. They define the expected
results without optimizing for scale, and serve as both documentation and test oracles.
A ``{{name}}`` placeholder includes the statement with that name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and expand its includes."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is named {name!r}")


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: "\n" + load_statement(match[1]), sql)
