"""Fault injection helpers for failing a job at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1, afterwards: bool = False):
    """Patch `method` to raise `Stopped` from its `call`-th call onward. If `afterwards`, run the original first."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped(f"Stopped at {method}")

    with patch.object(owner, method, inject_failure):
        yield
