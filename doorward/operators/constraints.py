"""Data quality checks for table constraints.

Every check returns `(table_name, rule, row_key)` and at most one detail column, so the results can
be unioned. The rules themselves are declared in `doorward.schema`.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from doorward.functions.text import is_email, stored_length
from doorward.plans.groups import count_by, union_all
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.schema import ACCOUNT_IMPORTS, STORED_SPECS, TableSpec
from doorward.tables import Tables

# Maps each kind of rule to the summary column that counts its violating rows.
_COUNT_COLUMNS_BY_KIND = {
    "not_null": "null_rows",
    "length": "long_rows",
    "email_format": "malformed_rows",
    "unique": "duplicate_rows",
    "reference": "orphan_rows",
}


class _RowRule(NamedTuple):
    """A row-level rule, evaluated independently of other rows."""

    name: str
    broken: Column
    details: tuple[Column, ...] = ()


def get_constrained_specs(tables: Tables) -> list[TableSpec]:
    """Return the specs of the tables in `tables` that have constraints."""
    return [spec for spec in (*STORED_SPECS, ACCOUNT_IMPORTS) if spec.name in tables]


def row_key(spec: TableSpec) -> Column:
    """Format the row's key as a string, joining the parts of a composite key with `:`."""
    return _format_key(spec.key).alias("row_key")


def check_not_null(tables: Tables) -> DataFrame:
    """Find null values in required columns."""
    return _check_rows(tables, _not_null_rules)


def check_lengths(tables: Tables) -> DataFrame:
    """Find strings that exceed their column's length limit, reporting the length as `chars`."""
    return _check_rows(tables, _length_rules)


def check_email_format(tables: Tables) -> DataFrame:
    """Find malformed emails, reporting the value as `email`."""
    return _check_rows(tables, _email_rules)


def check_unique_keys(tables: Tables) -> DataFrame:
    """Find duplicates in unique keys, reporting the value as `row_key` and its row count as `copies`."""
    return union_all(
        _find_duplicate_keys(tables[spec.name], key).select(
            *_rule_label_columns(spec, _unique_rule_name(key)),
            _format_key(key).alias("row_key"),
            "copies",
        )
        for spec in get_constrained_specs(tables)
        for key in spec.unique
    )


def check_references(tables: Tables) -> DataFrame:
    """Find rows whose foreign key has no parent row, reporting it as `missing_id`. Null keys are ignored."""
    return union_all(
        _find_orphan_rows(tables[spec.name], column, tables[parent]).select(
            *_rule_label_columns(spec, _foreign_key_rule_name(column)),
            row_key(spec),
            col(column).alias("missing_id"),
        )
        for spec in get_constrained_specs(tables)
        for column, parent in spec.parents.items()
    )


def bad_rows(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return the full rows of a table that violate any rule, listing the rules in `broken_rules`.

    Violating key values are found first, using only the key columns. There are normally few enough
    for Spark to broadcast, which avoids shuffling the wide rows.
    """
    df = tables[spec.name]
    invalid_keys_by_rule = {
        _unique_rule_name(key): _find_duplicate_keys(df, key).select(*key)
        for key in spec.unique
    }
    for column, parent in spec.parents.items():
        invalid_keys_by_rule[_foreign_key_rule_name(column)] = _find_orphan_rows(
            df.select(column).distinct(), column, tables[parent]
        )
    invalid_keys = materialize(
        union_all(
            keys.withColumn("rule", lit(rule))
            for rule, keys in invalid_keys_by_rule.items()
        )
    )

    row_rules = (*_not_null_rules(spec), *_length_rules(spec), *_email_rules(spec))
    violation_labels = [when(rule.broken, rule.name) for rule in row_rules]
    for index, (rule, keys) in enumerate(invalid_keys_by_rule.items()):
        label_column = f"mark_{index}"
        labeled_keys = invalid_keys.where(col("rule") == rule).select(
            *keys.columns, col("rule").alias(label_column)
        )
        df = lookup_join(df, labeled_keys, keys.columns)
        violation_labels.append(col(label_column))
    broken_rules = array_compact(array(*violation_labels)).alias("broken_rules")
    return df.where(coalesce(*violation_labels).isNotNull()).select(
        *spec.columns, broken_rules
    )


def list_violations(spec: TableSpec, invalid_rows: DataFrame) -> DataFrame:
    """Explode the output of `bad_rows` into one `(table_name, rule, row_key)` row per violation."""
    return invalid_rows.select(
        lit(spec.name).alias("table_name"),
        explode("broken_rules").alias("rule"),
        row_key(spec),
    )


def summarize_violations(
    spec: TableSpec, df: DataFrame, invalid_rows: DataFrame
) -> DataFrame:
    """Summarize a table in one row: row count, invalid rows by rule kind and in total, and a `passed` flag."""
    rule_kinds = invalid_rows.selectExpr(
        "transform(broken_rules, rule -> substring_index(rule, ':', 1)) AS kinds"
    )
    counts = rule_kinds.agg(
        *(
            count_if(array_contains("kinds", kind)).alias(name)
            for kind, name in _COUNT_COLUMNS_BY_KIND.items()
        ),
        count("*").alias("bad_rows"),
    )
    return counts.select(
        lit(spec.name).alias("table_name"),
        df.select(count("*")).scalar().alias("row_count"),
        *counts.columns,
        expr("bad_rows = 0 AS passed"),
    )


def _not_null_rules(spec: TableSpec) -> Iterator[_RowRule]:
    for column in spec.required:
        yield _RowRule(f"not_null:{column}", isnull(column))


def _length_rules(spec: TableSpec) -> Iterator[_RowRule]:
    for column, limit in spec.limits.items():
        length = stored_length(column)
        yield _RowRule(
            f"length:{column}", length > limit, (length.cast("bigint").alias("chars"),)
        )


def _email_rules(spec: TableSpec) -> Iterator[_RowRule]:
    for column in spec.emails:
        yield _RowRule("email_format", ~is_email(column), (col(column).alias("email"),))


def _check_rows(
    tables: Tables, get_rules: Callable[[TableSpec], Iterator[_RowRule]]
) -> DataFrame:
    """Evaluate all row-level rules of one kind in a single scan per table, without a shuffle."""
    results = []
    for spec in get_constrained_specs(tables):
        if rules := list(get_rules(spec)):
            violation_structs = [
                when(rule.broken, struct(lit(rule.name).alias("rule"), *rule.details))
                for rule in rules
            ]
            invalid_rows = tables[spec.name].where(
                reduce(or_, (rule.broken for rule in rules))
            )
            violations = invalid_rows.select(
                row_key(spec), inline(array_compact(array(*violation_structs)))
            )
            results.append(
                violations.select(
                    lit(spec.name).alias("table_name"),
                    "rule",
                    *violations.drop("rule").columns,
                )
            )
    return union_all(results)


def _find_duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return count_by(df.dropna(subset=key), key, "copies").where("copies > 1")


def _find_orphan_rows(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    return lookup_join(
        df.where(isnotnull(column)),
        parent.select(col("id").alias(column)),
        [column],
        "left_anti",
    )


def _unique_rule_name(key: tuple[str, ...]) -> str:
    return f"unique:{','.join(key)}"


def _foreign_key_rule_name(column: str) -> str:
    return f"reference:{column}"


def _rule_label_columns(spec: TableSpec, rule: str) -> list[Column]:
    return [lit(spec.name).alias("table_name"), lit(rule).alias("rule")]


def _format_key(columns: tuple[str, ...]) -> Column:
    return array_join(
        array(*(col(column).cast("string") for column in columns)), ":", ""
    )
