"""Fixtures for the corpus tests."""

import pytest

from tests.samples import LARGE_TABLE_CONF


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(params=["broadcast joins", "salted joins"])
def either_plan(request, configure):
    """Run a test with both the small-table (broadcast join) and large-table (salted join) query plans."""
    configure(LARGE_TABLE_CONF if request.param == "salted joins" else {})
