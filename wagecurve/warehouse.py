"""Storage for the salaries, levels and all derived tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from wagecurve.plans.upkeep import means_following
from wagecurve.sources.tables import TableStore, Transaction


class Warehouse(TableStore):
    """A table store that updates stored means in the same commit as any write to their inputs."""

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        with super().transaction() as txn, means_following(txn):
            yield txn
