"""Reference SQL (DuckDB dialect) stating what several queries return.

Each query file is named for what it computes and runs over views named
after the input tables. A first line ``-- needs: a b`` puts the shared
fragments ``a.sql`` and ``b.sql`` (common table expressions) in front of it.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """Full SQL text of ``<name>.sql`` with the fragments it needs in front."""
    text = _text(name)
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- needs:"):
        return text
    parts = [_text(fragment) for fragment in first[len("-- needs:"):].split()]
    return "\n".join(parts + [text])
