import os

import pytest

from marketlake.session import local_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the landed test tables, under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    return local_session("marketlake-tests", shuffle_partitions=8)
