"""The one-pass correlation equals the five rules computed one by one."""

import os

import pytest

from tests.sqlcheck import _norm
from vigil.operators import correlate as C
from vigil.plans import events as PE


def _bag(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("per_ip", [False, True])
def test_one_pass_equals_each_rule(spark, data_root, folder, per_ip):
    events = PE.events(spark, os.path.join(data_root, folder), per_ip=per_ip).cache()
    one = C.correlate(events)
    each = C.correlate_each(events)
    assert _bag(one) == _bag(each.select(*one.columns))
    events.unpersist()
