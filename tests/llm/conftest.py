import pytest

from tendertrace.operators import skew
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_docs(spark):
    return made_up.with_clashing_columns(
        made_up.table(spark, made_up.make_edge_case_documents())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.table(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch, eager_slicing):
    """Force small tables to use the join strategies for tables too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
