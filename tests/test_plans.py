"""Physical plans keep work in the JVM, push filters to scans and prune partitions."""

import contextlib
import io

import pytest
from movielake.sources.inputs import Inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_build_writes_quarantine_beside_staging(spark, sf001):
    from movielake.plans import lake
    from movielake.session import fresh_folder

    out = fresh_folder(spark, "test-quarantine")
    lake.build_lake(Inputs(spark, sf001), out)
    quarantine = lake.read_quarantine(spark, out).collect()
    assert quarantine and {r.reason for r in quarantine} <= {"unparsable", "no_id", "mistyped"}
