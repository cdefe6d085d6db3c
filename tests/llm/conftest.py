import re

import pytest

CROSS_JOIN_PLAN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"
PYTHON_EXEC_PLAN_PATTERN = "EvalPython|InPandas|InArrow|ExistingRDD"


@pytest.fixture(autouse=True)
def no_cross_joins(written_plans):
    yield
    assert re.findall(CROSS_JOIN_PLAN_PATTERN, "\n".join(written_plans)) == []


@pytest.fixture
def stays_in_the_jvm(written_plans):
    yield
    assert re.findall(PYTHON_EXEC_PLAN_PATTERN, "\n".join(written_plans)) == []
