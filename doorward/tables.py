"""Containers for the operators' input DataFrames and the table changes they produce."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorward.plans.groups import union_all
from doorward.schema import SPECS, get_child_tables, get_table_spec


@dataclass(frozen=True)
class Changes:
    """A set of table overwrites and appends to apply atomically.

    Appended rows may include extra columns, such as the originating request.
    """

    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The names of the changed tables."""
        return list(dict.fromkeys([*self.replaced, *self.appended]))


class Tables:
    """Lazily loaded tables, keyed by name, with the last id issued for each."""

    users: DataFrame
    access_roles: DataFrame
    permissions: DataFrame
    user_roles: DataFrame
    role_permissions: DataFrame
    sessions: DataFrame
    login_logs: DataFrame
    registrations: DataFrame
    login_attempts: DataFrame
    access_requests: DataFrame
    api_calls: DataFrame
    account_imports: DataFrame

    def __init__(
        self,
        loaders: Mapping[str, Callable[[], DataFrame]],
        last_ids: Mapping[str, int] | None = None,
    ) -> None:
        self._loaders = {name: cache(loader) for name, loader in loaders.items()}
        self._last_ids = dict(last_ids or {})

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Tables":
        """Create an instance from DataFrames read from any source, such as a catalog or a database."""
        return cls({}).replacing(**dataframes)

    def replacing(self, **dataframes: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced or added."""
        return Tables(
            self._loaders
            | {name: partial(dataframes.get, name) for name in dataframes},
            self._last_ids,
        )

    def __contains__(self, name: str) -> bool:
        return name in self._loaders

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"table {name!r} is not among the inputs: {sorted(self._loaders)}"
            )
        return self._loaders[name]()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS:
            raise AttributeError(name)
        return self[name]

    def last_id(self, name: str) -> int:
        """Return the last id issued for a table. New rows must use higher ids.

        A plain export does not record it, so it falls back to the maximum id in the table or in any foreign
        key referencing it. This stops a new account from inheriting a deleted account's sessions or roles.
        """
        if name not in self._last_ids:
            max_id = get_max_id(self[name]) if name in self else 0
            referenced_ids = [
                self[child.name].select(col(foreign_key).alias("id"))
                for child, foreign_key in get_child_tables(name)
                if child.name in self
            ]
            self._last_ids[name] = (
                get_max_id(union_all(referenced_ids), max_id)
                if referenced_ids
                else max_id
            )
        return self._last_ids[name]

    def last_ids_after(self, changes: Changes) -> dict[str, int]:
        """Return the last issued ids after applying `changes`. Deleting rows never lowers them."""
        updated_ids = {
            name: self.last_id(name)
            for name in changes.names
            if name in SPECS and SPECS[name].has_ids
        }
        for name in updated_ids.keys() & changes.appended.keys():
            updated_ids[name] = get_max_id(changes.appended[name], updated_ids[name])
        return self._last_ids | updated_ids

    def apply(self, changes: Changes) -> "Tables":
        """Return the tables with `changes` applied, without writing to storage."""

        def build_updated_table(name: str) -> DataFrame:
            base_df = changes.replaced[name] if name in changes.replaced else self[name]
            parts = (
                [base_df, changes.appended[name]]
                if name in changes.appended
                else [base_df]
            )
            return union_all(
                part.select(*get_table_spec(name).columns) for part in parts
            )

        loaders = self._loaders | {
            name: partial(build_updated_table, name) for name in changes.names
        }
        return Tables(loaders, self.last_ids_after(changes))


def get_max_id(df: DataFrame, lower_bound: int = 0) -> int:
    """Return the maximum `id`, or `lower_bound` if none exceeds it. Parquet predicate pushdown skips lower ids."""
    return df.where(col("id") > lower_bound).agg(F.max("id")).first()[0] or lower_bound
