"""Reference SQL statements of the reports, one ``.sql`` file per report in ``sql/``.

Each statement restates a report's definition over the flat tables
(``fs_index``, ``fs_checksum``, ``fs_scan_history`` and the small tables)
for an independent engine; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
