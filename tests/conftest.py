import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from scorefold import Settings
from scorefold.session import build_session
from scorefold.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_inputs
from tests.support.dataset import Dataset
from tests.support.plans import assert_plan_scales, collect_with_plan_check


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn300m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Generated tables at a scale factor large enough to exercise every report rule."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small tables that consist mostly of edge cases."""
    return Dataset(write_edge_case_inputs(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def written_plans_are_checked():
    """Apply the same query plan checks to every stored or staged table as to job results."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_plan_scales(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, dataset):
    """Completed futures for each ``job`` used by the module's selected tests. The jobs are small, so they run concurrently."""
    tests = (test for test in request.session.items if test.module is request.module)
    jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "outcomes" in test.fixturenames
    )

    def run_job(job):
        return collect_with_plan_check(job(spark, dataset.path))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.output_dir)


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small data spans several tasks, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
