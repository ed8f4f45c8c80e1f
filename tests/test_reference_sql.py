"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from loadscope.plans import  readings_jobs
from oracle import assert_same, run_sql


def test_upsert_store_matches_reference_sql(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    assert_same(readings_jobs.readings_upsert(spark, path).toPandas(), run_sql(path, readings_jobs.READINGS_UPSERT_SQL))
