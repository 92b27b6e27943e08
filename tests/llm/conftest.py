"""Fixtures for the corpus operators."""

import pytest

from coursemart.llm import buckets, tally
from tests.support import settings


@pytest.fixture
def in_many_parts(spark, monkeypatch):
    """Lower the size limits so small inputs span many blocks, shards and tiles, and disable broadcast joins."""
    monkeypatch.setattr(tally, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(tally, "SHARD_KEYS", 20_000)
    monkeypatch.setattr(buckets, "TILE_SIDE", 7)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")
