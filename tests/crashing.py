"""Fault injection helpers that simulate a job being killed at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from brokerbook.sources.location import Location


class Crash(Exception):
    pass


@contextmanager
def crash_before_commit(part_of_path: str) -> Iterator[None]:
    """Raise `Crash` after the files for a matching target path are staged, just before they are committed."""
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if part_of_path in target.path:
            raise Crash(target.path)
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        yield
