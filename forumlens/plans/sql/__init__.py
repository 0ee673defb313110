"""Plain SQL statements of what several jobs return, for checking them in another engine.

Each ``<job>.sql`` reads the forum and batch tables by their names and returns
the job's columns.  They are written independently of the DataFrame code.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
