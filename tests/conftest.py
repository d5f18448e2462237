import pytest
from pyspark.sql import SparkSession

from footcast.runtime import SESSION_SETTINGS
from tests.awkward import make_edge_case_tables
from tests.patterned import make_seasonal_tables
from tests.support import sample_data_path, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use unusual values for settings that vary between clusters, to expose accidental dependencies on them.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def patterned(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("patterned"), **make_seasonal_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Return an output directory that does not exist yet. Its name contains a space to exercise path conversions."""
    return str(tmp_path / "job output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
