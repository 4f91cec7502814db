"""Make pipeline runs restartable by skipping stages whose output table is already populated."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Literal, NamedTuple

from salesmill.sources.lake import DeliveryPartitionedTable, Table

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """The outcome of a stage: whether its table was built or reused, and the resulting row count."""

    stage: str
    action: Literal["built", "reused"]
    row_count: int


def build_if_needed(
    table: Table | DeliveryPartitionedTable,
    build: Callable[[], None],
    *,
    refresh: bool = False,
) -> StageResult:
    """Call ``build`` to write ``table`` if the table is missing, empty or incomplete, or if ``refresh`` is set."""
    should_reuse = not refresh and table.has_rows()
    if not should_reuse:
        build()
    result = StageResult(
        table.name, "reused" if should_reuse else "built", table.read().count()
    )
    log.info("%s: %s, %d rows", *result)
    return result
