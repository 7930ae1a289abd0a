import os
import shutil

import pytest

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerlens-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    yield str(tmp_path)
    shutil.rmtree(tmp_path, ignore_errors=True)
