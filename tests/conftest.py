import glob
import json
import os
import tempfile

import pytest

from kestrel.session import build_session, shared_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale folder most tests run on."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="kestrel-test-")
    session = build_session(master="local[*]", shuffle_partitions=8, app="kestrel-tests", spark__checkpoint__dir=work)
    yield session
    session.stop()


@pytest.fixture
def report_of(spark, sf):
    """Runs a job; gives its rows and the newest report it kept."""
    def run(job, name):
        out = job(spark, sf).toPandas()
        newest = max(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/report-{name}-*"), key=os.path.getmtime)
        return out, json.loads(spark.read.text(newest).first()[0])

    return run
