"""Reference SQL (DuckDB dialect) stating what some reports return, over tables named as the inputs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
