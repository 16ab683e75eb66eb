import os
import tempfile

import pytest

from subrev.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="subrev-test-ckpt-")
    session = build_session("local[4]", app_name="subrev-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint})
    yield session
    session.stop()
