from __future__ import annotations

import re
from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from feedworks.scratch import Scratch


@pytest.fixture
def native_only() -> Iterator[None]:
    """Fail the test if a materialized DataFrame's plan uses a Python UDF, Cartesian product or nested loop join."""
    original_keep = Scratch.keep

    def keep_with_plan_check(
        scratch: Scratch, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
        ), plan
        return original_keep(scratch, rows, partition_by)

    with mock.patch.object(Scratch, "keep", keep_with_plan_check):
        yield
