import os

import pytest

from tastemill.functions.vectors import seeded_vector
from tastemill.operators.als import SEED
from tastemill.session import build_session, configured
from tastemill.sources.dataset import Dataset
from tests.support import NO_BROADCAST_CONF, vectors
from tests.world import SampleDataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "2",
        # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a realistic dataset of about 60,000 ratings, for model quality tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def world(tmp_path_factory):
    return SampleDataset(str(tmp_path_factory.mktemp("world")))


@pytest.fixture(scope="session")
def start(spark, world):
    """Initial item factors for training; lower-rank models use a prefix of each vector."""
    items = Dataset(spark, world.folder).ratings.select("item_id").distinct()
    return vectors(
        items.withColumn("features", seeded_vector("item_id", 12, SEED)), "item_id"
    )


@pytest.fixture
def data(spark, world):
    return Dataset(spark, world.folder)


@pytest.fixture(params=["broadcast", "shuffle"])
def strategy(request, spark):
    """Run a test twice: with broadcasting enabled, and with it disabled to simulate large inputs."""
    with configured(spark, NO_BROADCAST_CONF if request.param == "shuffle" else {}):
        yield request.param


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
