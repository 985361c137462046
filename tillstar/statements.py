"""The DuckDB statements that say what many queries return.

Each is a .sql file beside the code of its query, named after the query. Statements over the
clean feed name the two shared parts, ``{judged_feed}`` and ``{clean_feed}``, instead of
repeating them."""

from __future__ import annotations

from pathlib import Path

SHARED = ["judged_feed", "clean_feed"]


def statements() -> dict[str, str]:
    """Query name -> complete statement."""
    found = {path.stem: path.read_text() for path in sorted(Path(__file__).parent.rglob("*.sql"))}
    shared = {name: found.pop(name).rstrip("\n") for name in SHARED}
    for name, text in shared.items():
        found = {query: sql.replace("{" + name + "}", text) for query, sql in found.items()}
    return found
