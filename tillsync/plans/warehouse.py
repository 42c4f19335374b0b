"""Where the loads write: stores, indexes, archives, audits, rejects, cursors."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillsync import session
from tillsync.sinks.keyed import Target


@dataclass
class Warehouse:
    """Sink locations under one root, with optional connector targets.

    ``targets`` overrides a sink by name (``"store/sales"``,
    ``"index/customers"``, ...), e.g. with a Cassandra table or an
    Elasticsearch index; everything else is a file table under ``root``.
    ``store`` and ``index`` switch those sinks on or off; fact archives are
    always written.
    """

    root: str
    targets: dict[str, Target] = field(default_factory=dict)
    store: bool = True
    index: bool = True

    def target(self, kind: str, name: str, fmt: str = "parquet") -> Target:
        return self.targets.get(f"{kind}/{name}") or Target(posixpath.join(self.root, kind, name), fmt)

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse under the session's shared work folder."""
    return Warehouse(session.new_folder(spark, purpose))
