"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def power_cut(owner, name, at_call=1, after=False):
    """Inject a failure before (or ``after``) call number ``at_call`` to ``owner.name``; expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
