import os
from collections import Counter

import pytest

from tests.compare import get_physical_plan
from weftline.operators.graph import search
from weftline.settings import HOT_KEY_THRESHOLD, TILE_ROWS, overridden, session_builder
from weftline.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def session():
    spark = (
        session_builder("weftline tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def hot(spark, monkeypatch):
    """Lower the thresholds so that a few rows trigger the hot-key and large-search code paths."""
    monkeypatch.setattr(search, "MIN_CACHED_RANKS", 5)
    with overridden(spark, {HOT_KEY_THRESHOLD.key: 6, TILE_ROWS.key: 3}):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_way(request):
    """Run a test twice: with default settings and with the hot-key code paths."""
    if request.param == "hot":
        request.getfixturevalue("hot")


@pytest.fixture
def steps(monkeypatch):
    """Record the number of steps taken by each ``Search.advance`` call."""
    original_advance = search.Search.advance
    step_counts = []

    def recording_advance(self, *args, **metrics):
        steps_before = self.steps
        improved = original_advance(self, *args, **metrics)
        step_counts.append(self.steps - steps_before)
        return improved

    monkeypatch.setattr(search.Search, "advance", recording_advance)
    return step_counts


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plans of writes, keeping the first two per schema to limit iterations."""
    df_class = type(spark.range(0))
    captured_plans = []
    writes_by_schema = Counter()
    get_writer = df_class.write.fget

    def recording_writer(df):
        writes_by_schema[df.schema.simpleString()] += 1
        if writes_by_schema[df.schema.simpleString()] <= 2:
            captured_plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(recording_writer))
    return captured_plans


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")
