import pytest

from riskloom.plans.serving.jobs import build_model_artifacts
from riskloom.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, data_dir, settings


@pytest.fixture(scope="session")
def spark():
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Generated code in these tests is too short-lived to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def model_dir(spark, tmp_path_factory, small_dir):
    output_dir = str(tmp_path_factory.mktemp("model"))
    build_model_artifacts(spark, small_dir, output_dir)
    return output_dir


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
