"""Stored intermediate tables can be deleted, and nothing else can."""

from pathlib import Path

import pytest

from sessionlens.sources.sinks import checkpoint_folder, discard, stored


def test_only_stored_tables_are_deleted(spark, tmp_path):
    folder = Path(checkpoint_folder(spark).removeprefix("file:")) / "sessionlens"
    kept, gone = stored(spark.range(3), "kept-table"), stored(spark.range(5), "gone-table")
    assert (kept.count(), gone.count()) == (3, 5)
    before = set(folder.iterdir())
    discard(gone)
    assert [p.name.startswith("gone-table") for p in before - set(folder.iterdir())] == [True]
    assert kept.count() == 3

    spark.range(2).write.parquet(str(tmp_path / "given"))
    with pytest.raises(KeyError):
        discard(spark.read.parquet(str(tmp_path / "given")))
    assert spark.read.parquet(str(tmp_path / "given")).count() == 2
