import re

import pytest

from notecast.llm import steps
from tests.llm.support import get_executed_plan


@pytest.fixture
def native(monkeypatch):
    """Assert that neither a result nor any materialized step runs Python on the executors."""
    materialize = steps.materialize

    def assert_native_plan(df):
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(df))
        return df

    monkeypatch.setattr(
        steps, "materialize", lambda df, path: materialize(assert_native_plan(df), path)
    )
    return assert_native_plan
