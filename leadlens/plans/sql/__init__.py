"""DuckDB SQL that states what each job returns, kept beside the jobs as an independent check.

Each `<job>.sql` file is one SELECT over the input tables, registered as views under their
own names. A file may pull in shared common-table expressions with a line `-- use: <name>`,
which inserts `fragments/<name>.sql` (itself possibly using other fragments) into its WITH
clause. Tests run both sides over the same tables and compare the rows.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
_USE = re.compile(r"^--\s*use:\s*([a-z_0-9]+)\s*$", re.M)


def _fragment(name: str, seen: list[str]) -> None:
    if name in seen:
        return
    body = (HERE / "fragments" / f"{name}.sql").read_text()
    for dep in _USE.findall(body):
        _fragment(dep, seen)
    seen.append(name)


@cache
def load(job: str) -> str:
    """The SQL for one job, with its fragments expanded into one WITH clause."""
    body = (HERE / f"{job}.sql").read_text()
    used: list[str] = []
    for dep in _USE.findall(body):
        _fragment(dep, used)
    body = _USE.sub("", body).strip()
    if not used:
        return body
    ctes = ",\n".join(_USE.sub("", (HERE / "fragments" / f"{n}.sql").read_text()).strip() for n in used)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
