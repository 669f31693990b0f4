"""Helpers for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def texts(spark, sample_dir):
    """doc_id -> text of the small documents table."""
    return {r[0]: r[1] for r in spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text").collect()}
