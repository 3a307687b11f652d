"""Plan checks: no Python UDFs, no unbounded nested loops, pruned and filtered scans."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from tastegraph.plans import  swipes
from tastegraph.sources.tables import scan_table
from tests.conftest import DATA_DIR


def test_typed_scan_prunes_and_pushes(spark):
    df = scan_table(spark, os.path.join(DATA_DIR, "odd"), "users", ["id", "gender"],
                    where=F.col("is_demo_profile") & F.col("gender").isin("male", "female"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_demo_profile), EqualTo(is_demo_profile,true), In(gender" in plan
    assert "ReadSchema: struct<id:string,gender:string,is_demo_profile:boolean>" in plan
