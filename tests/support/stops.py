"""Fault injection for simulating a job crash at a chosen call."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(owner, name: str):
    """Patch ``owner.name`` to raise ``SimulatedCrash`` and assert that the block raises it."""
    with patch.object(owner, name, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield
