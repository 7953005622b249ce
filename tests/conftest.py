import os
from pathlib import Path

import pytest

from receiptlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoint")
    warehouse = tmp_path_factory.mktemp("warehouse")
    s = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": str(ckpt),
        "spark.sql.warehouse.dir": str(warehouse),
        "spark.driver.memory": "4g",
    })
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


def rows(df, ndigits=4):
    """Collected rows as tuples with floats rounded, for multiset comparisons."""
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
    return out


def same_rows(a, b):
    return sorted(a, key=repr) == sorted(b, key=repr)
