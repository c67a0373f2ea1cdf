import os
import tempfile

import pytest

from pricepanel.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="pricepanel-tests-")
    session = build_session("local[4]", 4, app_name="pricepanel-tests", extra={
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.sql.files.openCostInBytes": "1048576",
    })
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="pricepanel-out-")
