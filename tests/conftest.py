import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from mostrador.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mostrador-tests-")
    s = build_session("local[4]", app_name="mostrador-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": scratch,
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    return odd if os.path.isdir(odd) else os.path.join(base, "sf0.001")
