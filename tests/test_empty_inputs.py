"""Every job runs on a data folder whose tables exist but hold no rows yet."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from chartscope.cli import available_jobs
from chartscope.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = available_jobs()[name](spark, empty_dir).collect()
    if name not in ("clean_genre_vocabulary", "curated_vocabulary", "indicator_drop_report"):
        assert rows == []
