"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from tagstream.sources.storage import Folder


class InjectedFailure(Exception):
    pass


@contextmanager
def fail_at(
    owner: object, name: str, call: int = 0, afterwards: bool = False
) -> Iterator[None]:
    """Patch a function to fail on the given zero-based call, either before or after it runs."""
    original = getattr(owner, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise InjectedFailure(name)

    with patch.object(owner, name, wrapper):
        yield


def fail_at_move(call: int) -> AbstractContextManager[None]:
    return fail_at(Folder, "move", call)
