import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import data_dir
from tonewatch.models.release import Release
from tonewatch.storage import CHECKPOINT_DIR


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a half-hour UTC offset to catch code that assumes the session time zone is UTC.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def release(spark):
    return Release.load(spark, data_dir("sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return data_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def work_tables(configure, tmp_path_factory):
    """Return a function that lists the work tables created during the test and not yet deleted."""
    work_dir = tmp_path_factory.mktemp("work")
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(CHECKPOINT_DIR, str(work_dir))
    return lambda: sorted(path.name for path in work_dir.iterdir())


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
