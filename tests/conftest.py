import tempfile

import pytest

from creditflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # tests own their checkpoint folder; a cluster names a shared one
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="creditflow-test-ckpt-"))
    yield session
    session.stop()
