from pathlib import Path

import pytest

from priceproof.llm.documents import MAX_BROADCAST_SETTING
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def corpus(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture
def without_broadcasts(spark):
    """Shuffle every join and split skewed partitions, as happens to a corpus of real size."""
    overrides = CLUSTER_LIKE_CONF | {MAX_BROADCAST_SETTING: "-1"}
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
