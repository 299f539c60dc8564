"""Fault injection: fail a job partway through to verify that a plain restart recovers."""

import logging
from collections.abc import Callable
from dataclasses import replace

from tillhouse.sources.store import TableStore

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a job failure."""


def inject_failure_after_write(
    store: TableStore, table: str, job: Callable[[TableStore], object]
) -> None:
    """Run ``job`` against the store and make it fail immediately after it writes ``table``."""

    def fail_on_write(written_table: str) -> None:
        if written_table == table:
            raise InjectedFailure(f"stopped after writing {table}")

    try:
        job(replace(store, on_write=fail_on_write))
    except InjectedFailure as error:
        log.error("the run failed and published nothing: %s", error)
    else:
        log.warning("the job was not stopped, as it had nothing to write to %s", table)
