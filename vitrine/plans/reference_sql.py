"""Reference SQL of the queries, for checking them with another engine.

Each query's SQL lives in ``sql/<name>.sql`` beside this module and reads
the operational tables by their extract names.  Shared building blocks
(the facts and dimensions) live in ``sql/_<block>.sql``; a file lists the
blocks it uses on a ``-- needs:`` line and they are put in front of it as
common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _needs(text: str) -> list[str]:
    found = _NEEDS.search(text)
    return [n.strip() for n in found.group(1).split(",")] if found else []


def _block_order(names: list[str], seen: list[str]) -> list[str]:
    for name in names:
        if name in seen:
            continue
        _block_order(_needs((SQL_DIR / f"_{name}.sql").read_text()), seen)
        seen.append(name)
    return seen


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str, directory: Path | str | None = None) -> str:
    """The full SQL of query ``name``, with its building blocks inlined.

    ``directory`` holds the query's own file when it is not beside this
    module; building blocks always come from here.
    """
    body_text = (Path(directory or SQL_DIR) / f"{name}.sql").read_text()
    blocks = [_strip_comments((SQL_DIR / f"_{b}.sql").read_text())
              for b in _block_order(_needs(body_text), [])]
    body = _strip_comments(body_text)
    if not blocks:
        return body
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(blocks) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(blocks) + "\n" + body
