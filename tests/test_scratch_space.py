"""Test staging tables on a filesystem that is accessible to Spark but not to Arrow."""

from __future__ import annotations

import pytest

from tallyway.session import overridden
from tallyway.sources import storage
from tests.support import collect_sorted_rows


@pytest.fixture
def mounted(spark, tmp_path, monkeypatch):
    """Yield a directory mounted as the checkpoint root at a ViewFS URI that only Spark can resolve."""
    monkeypatch.setattr(storage, "checkpoint_root", lambda _: "viewfs://shared/scratch")
    with overridden(
        spark, {"fs.viewfs.mounttable.shared.link./scratch": tmp_path.as_uri()}
    ):
        yield tmp_path


def test_staging_and_cleanup_use_only_spark(spark, mounted):
    with storage.workspace(spark, "step") as staging_dir:
        staged_df = storage.staged(
            storage.staged(spark.range(5), staging_dir).filter("id > 2")
        )
        assert list(mounted.glob("step-*/rows-*/*.parquet"))
    assert not list(mounted.glob("step-*/rows-*"))
    assert collect_sorted_rows(staged_df) == [(3,), (4,)]
