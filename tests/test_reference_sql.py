import decimal
import math

import duckdb
import pytest

from receiptlens import jobs
from receiptlens import sql as reference

ORDERED = {"brand_interactions", "domain_interactions"}
WRITES = {"ingest_receipt_events", "ingest_open_events"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if not (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)):
            return False
    return True


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("receipt_events", "open_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    d = str(data_root / folder)
    kwargs = {"namespace": f"sqlcheck_{folder.replace('.', '_')}"} if name in WRITES else {}
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, d, **kwargs).collect()]
    want = _duck(d, reference.reference_sql(name))
    if name not in ORDERED:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want)
    assert all(_close(a, b) for a, b in zip(got, want))
