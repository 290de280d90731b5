"""Fixtures of the corpus operators.  All texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from corpus_rows import ODD


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").config("spark.driver.memory", "4g").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_documents(spark):
    """Odd texts with an id that is null once and repeated once, and columns named like an operator's own."""
    ids = [*range(len(ODD) - 1), None]
    rows = [(i, t, "a", 1.0, 2, "b") for i, t in zip(ids, ODD)] + [(7, ODD[7], "a", 1.0, 2, "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double, n_words int, key string").repartition(3)


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.where("false")
