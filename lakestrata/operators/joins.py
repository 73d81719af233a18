"""Joins: code lookups, membership filters, crosswalks, reconciliation, densified grids.

Joins carry no hints: Spark broadcasts a side by its size in bytes, also when
that only shows at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..utils import all_not_null


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column,
                cols: Sequence[str] | None = None) -> DataFrame:
    """Left join decoding a code; an unknown or NULL code keeps its row with NULLs."""
    right = lookup if cols is None else lookup.select(*(([on] if isinstance(on, str) else list(on)) + list(cols)))
    return df.join(right, on, "left")


def restrict_to_members(df: DataFrame, members: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Keep rows whose key appears in ``members``; never multiplies rows."""
    keys = [on] if isinstance(on, str) else on
    if isinstance(keys, Column):
        return df.join(members, keys, "left_semi")
    m = members.select(*keys).where(all_not_null(keys)).distinct()
    return df.join(m, keys, "left_semi")


def apply_crosswalk(df: DataFrame, rules: DataFrame, key: str, rule_key: str, rule_target: str,
                    rule_reason: str, out_key: str = "match_key") -> DataFrame:
    """Remap ``key`` through an exception list.

    Three states: no rule keeps the code; a rule with a target uses the
    target (spaces trimmed); a rule with a blank or NULL target matches
    nothing. Adds ``has_crosswalk_rule``, ``crosswalk_reason`` and ``out_key``.
    """
    r = rules.select(
        F.col(rule_key).alias("__rule_key"),
        F.nullif(F.trim(F.col(rule_target)), F.lit("")).alias("__rule_target"),
        F.col(rule_reason).alias("crosswalk_reason"),
    ).where(F.col("__rule_key").isNotNull())
    joined = df.join(r, F.col(key) == F.col("__rule_key"), "left")
    has_rule = F.col("__rule_key").isNotNull()
    return (joined
            .withColumn("has_crosswalk_rule", has_rule)
            .withColumn(out_key, F.when(has_rule, F.col("__rule_target")).otherwise(F.col(key)))
            .drop("__rule_key", "__rule_target"))


def full_outer_on_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join that keeps NULL keys out of the shuffle.

    Rows with a NULL key can match nothing; they are passed through on their
    own side instead of being hashed to a single task.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    l_keyed, l_null = left.where(lk.isNotNull()), left.where(lk.isNull())
    r_keyed, r_null = right.where(rk.isNotNull()), right.where(rk.isNull())
    joined = l_keyed.join(r_keyed, l_keyed[left_key] == r_keyed[right_key], "full_outer")
    cols = joined.columns
    pad_right = l_null.select(*left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns])
    pad_left = r_null.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns], *right.columns)
    return joined.select(*cols).unionByName(pad_right).unionByName(pad_left)


def reconcile_sources(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      statuses: tuple[str, str, str] = ("both", "left_only", "right_only"),
                      status_col: str = "match_status") -> DataFrame:
    """Full outer join of two sources with a both / left-only / right-only status.

    Column names of the two sides must not clash; rename them first. The
    status comes from which side a row came from, so a row whose key is NULL
    is still attributed to its own side.
    """
    joined = full_outer_on_key(left.withColumn("__in_left", F.lit(True)),
                               right.withColumn("__in_right", F.lit(True)), left_key, right_key)
    in_left, in_right = F.col("__in_left").isNotNull(), F.col("__in_right").isNotNull()
    status = (F.when(in_left & in_right, F.lit(statuses[0]))
              .when(in_left, F.lit(statuses[1]))
              .otherwise(F.lit(statuses[2])))
    return joined.withColumn(status_col, status).drop("__in_left", "__in_right")


def entity_period_grid(entities: DataFrame, periods: DataFrame, period_col: str) -> DataFrame:
    """Every entity row paired with every distinct period value, without a cross join.

    The distinct periods (years, a short list) become one array that each
    entity row explodes. A NULL period is a distinct value too: when present,
    every entity also gets one row with a NULL period.
    """
    values = sorted((r[0] for r in periods.select(period_col).distinct().collect()), key=lambda v: (v is None, v))
    kind = periods.schema[period_col].dataType
    return entities.select("*", F.explode(F.array(*map(F.lit, values)).cast(T.ArrayType(kind))).alias(period_col))


def densify(grid: DataFrame, facts: DataFrame, keys: Sequence[str] | Column) -> DataFrame:
    """Left join facts onto a complete grid, so absent facts become NULL cells."""
    return grid.join(facts, keys, "left")


def missing_keys(expected: DataFrame, actual: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``expected`` whose key has no row in ``actual`` (NOT EXISTS)."""
    return expected.join(actual, on, "left_anti")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column,
               extra: Column | None = None) -> DataFrame:
    """Inner equi-join, with an optional residual predicate."""
    out = left.join(right, on, "inner")
    return out.where(extra) if extra is not None else out
