"""Reference SQL for the queries whose result SQL states directly.

Each ``.sql`` file beside the plan modules is DuckDB SQL over the input tables
registered as views under their own names; tests compare the Spark jobs with
it. A file may use another one as a subquery by writing ``@include(name)@``.
The dates in the files are the defaults of the jobs.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.dirname(__file__)
_INCLUDE = re.compile(r"@include\((\w+)\)@")


def sql_text(name: str) -> str:
    """The SQL of ``name.sql`` with its includes expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + sql_text(m.group(1)) + ")", body).strip()
