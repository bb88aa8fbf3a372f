"""Fixtures for the training-data operators."""

from __future__ import annotations

import os

import pytest

from fernlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("llm-tests")
    session = build_session("local[4]", extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    return session


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
