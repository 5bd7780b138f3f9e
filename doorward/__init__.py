"""Identity and access analytics on Apache Spark."""

from doorward.sources.snapshots import Folders, Snapshot, open_tables
from doorward.tables import Changes, Tables

__all__ = ["Changes", "Folders", "Snapshot", "Tables", "open_tables"]
