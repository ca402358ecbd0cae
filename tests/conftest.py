import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from staylytics.session import build_session
    session = build_session("local[*]", app_name="staylytics-tests",
                            extra_conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
