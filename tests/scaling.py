"""Helpers that force large-table query plans on small test tables."""

from contextlib import contextmanager

import pytest

from tillhouse.operators import combine
from tillhouse.sources import sizes

AUTO_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def as_if_large(spark):
    """Temporarily disable small-table optimizations and size-based broadcast joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizes, "MAX_TINY_BYTES", -1)
        patch.setattr(combine, "MAX_BROADCAST_ROWS", -1)
        with changed_settings(spark, {AUTO_BROADCAST: "-1"}):
            yield


@contextmanager
def changed_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
