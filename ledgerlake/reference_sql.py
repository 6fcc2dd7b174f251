"""Reference SQL (DuckDB dialect) stating what some jobs return.

The statements read the input tables as views under their own names
(``card_feed``, ``terminal_versions``, ...).  They are plain, single-machine
formulations used by the tests to check the Spark jobs on small data; the
jobs themselves never run them.  ``{{name}}`` inside a statement is replaced by
the statement of that name, so shared steps are written once.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(__file__), "operators", "sql")


def _raw(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def statement(name: str) -> str:
    """The SQL of ``name`` with its ``{other}`` references inlined."""
    text = _raw(name)

    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{\{([a-z_][a-z_0-9]*)\}\}",
                  lambda m: statement(m.group(1)).strip().rstrip(";"), body)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
