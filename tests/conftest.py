import pytest

from clickloom.sources.store import TableStore
from tests.awkward_shop import write_edge_case_shop
from tests.support import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))
