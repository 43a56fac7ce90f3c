"""DuckDB reference queries that the tests compare job output against.

Each query is a ``.sql`` file in this package, written for clarity rather than scale. A ``{{name}}``
placeholder expands to the query in ``name.sql``. Jobs that read XML or raw JSON have no reference
query.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    template = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), template)
