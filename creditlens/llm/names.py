"""Names for helper columns."""

from __future__ import annotations

from collections.abc import Iterable


def unused_name(name: str, columns: Iterable[str]) -> str:
    """``name``, made longer until none of ``columns`` has it; case does not tell columns apart."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
