import pytest

from weftline.llm.corpus import BROADCAST_BYTES
from weftline.llm.lookup import BLOCK_BYTES
from weftline.llm.verification import SLICE_SETS
from weftline.settings import HOT_KEY_THRESHOLD, overridden


@pytest.fixture
def large(spark):
    """Lower the thresholds so that a few rows trigger the query plans for large datasets."""
    overrides = {
        BROADCAST_BYTES.key: 1,
        BLOCK_BYTES.key: 2_000,
        SLICE_SETS.key: 8,
        HOT_KEY_THRESHOLD.key: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test twice: with default settings and with the query plans for large datasets."""
    if request.param == "large":
        request.getfixturevalue("large")
