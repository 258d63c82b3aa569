"""Data-quality rules.

Each rule reports ``(table_name, rule, column_name, violations, passed)``.
All row rules of one table are evaluated in a single aggregation
(``count_if`` per rule), so checking a table costs one scan however many
rules it has, and none where the table is checked while it is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.stage import write_stage


@dataclass(frozen=True)
class Rule:
    name: str
    column: str
    # Counts violations from the table's rows.
    violations: Column


def non_empty() -> Rule:
    """The table has at least one row (1 violation when it has none)."""
    return Rule("non_empty", "*", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))


def has_type(df: DataFrame, column: str, data_type: T.DataType, rule: str = "is_string") -> Rule:
    """The column has the expected type; otherwise every row violates it."""
    ok = df.schema[column].dataType == data_type
    return Rule(rule, column, F.lit(0) if ok else F.count(F.lit(1)))


def not_null(column: str) -> Rule:
    return Rule("not_null", column, F.count_if(F.col(column).isNull()))


def max_length(column: str, n: int) -> Rule:
    return Rule(f"max_length_{n}", column, F.count_if(F.length(column) > n))


def matches(column: str, pattern: str) -> Rule:
    """Non-NULL values contain a match for ``pattern``."""
    return Rule("matches", column, F.count_if(~F.col(column).cast("string").rlike(pattern)))


def forbid(name: str, column: str, predicate: Column) -> Rule:
    """No row matches ``predicate``."""
    return Rule(name, column, F.count_if(F.coalesce(predicate, F.lit(False))))


def _counts(rules: list[Rule]) -> list[Column]:
    return [r.violations.cast("long").alias(f"_r{i}") for i, r in enumerate(rules)]


def _report(table_name: str, counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule from the single row of ``counts``."""
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(r.name).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.col(f"_r{i}").alias("violations"),
        )
        for i, r in enumerate(rules)
    ]))
    out = counts.select(rows.alias("r")).select("r.*")
    return out.withColumn("passed", F.col("violations") == 0)


def run_rules(table_name: str, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate all rules over ``df`` in one aggregation, one row per rule."""
    return _report(table_name, df.agg(*_counts(rules)), rules)


def write_checked(table_name: str, df: DataFrame, rules: list[Rule], path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as the stage table at ``path`` and evaluate all rules on its rows as
    they are written, so checking costs no second pass. Returns the table's reader and
    what ``run_rules`` would give for it."""
    seen = Observation()
    written = write_stage(df.observe(seen, *_counts(rules)), path)
    schema = ", ".join(f"_r{i} long" for i in range(len(rules)))
    counts = df.sparkSession.createDataFrame([tuple(seen.get[f"_r{i}"] for i in range(len(rules)))], schema)
    return written, _report(table_name, counts, rules)
