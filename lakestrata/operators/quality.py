"""Data-quality checks: each returns its violations, and no rows means pass.

Generic checks (not NULL, unique, accepted values, relationships) are
parameterised by column; :func:`quality_report` turns a list of checks into
one row per check with its failure count and a pass / warn / error outcome.
An error fails the build; a warning is reported and does not.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .setops import union_all

ERROR = "error"
WARN = "warn"


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL, optionally only within the ``where`` scope."""
    cond = F.col(col).isNull()
    if where is not None:
        cond = F.coalesce(where, F.lit(False)) & cond
    return df.where(cond)


def not_null_counts(df: DataFrame, checks: Mapping[str, Column | None], label_cols: Mapping[str, str],
                    count_col: str = "rows_failing") -> DataFrame:
    """Many not-NULL checks on one table in a single scan.

    ``checks`` maps a column to its scope (``None`` for all rows). The result
    has one row per column with at least one failing row, labelled with the
    ``label_cols`` constants, and the number of failing rows.
    """
    aggs = []
    for col, scope in checks.items():
        cond = F.col(col).isNull()
        if scope is not None:
            cond = F.coalesce(scope, F.lit(False)) & cond
        aggs.append(F.struct(F.lit(col).alias("column_name"), F.count_if(cond).alias(count_col)))
    counts = df.agg(F.array(*aggs).alias("__c"))
    labels = [F.lit(v).alias(k) for k, v in label_cols.items()]
    return (counts.select(F.inline("__c"))
            .select(*labels, "column_name", count_col)
            .where(F.col(count_col) > 0))


def check_unique(df: DataFrame, col: str | Sequence[str], count_col: str = "rows_found") -> DataFrame:
    """Non-NULL key values found on more than one row, with their counts."""
    cols = [col] if isinstance(col, str) else list(col)
    return df.where(_all(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def _all(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_accepted_values(df: DataFrame, col: str, values: Sequence[object],
                          count_col: str = "rows_found") -> DataFrame:
    """Values outside the accepted list (exact, case-sensitive), with counts; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_col)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("__parent_key"), "left_anti"))


def check_ranges(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]],
                 nan_fails: bool = True) -> DataFrame:
    """Rows where some column is outside its inclusive ``(low, high)`` bounds.

    An open end is ``None``. NULL passes; NaN fails when ``nan_fails``.
    """
    cond = F.lit(False)
    for col, (low, high) in bounds.items():
        cond = cond | range_violation(col, low, high, nan_fails)
    return df.where(cond)


@dataclass(frozen=True)
class Check:
    """A named check over a relation; ``violations`` builds its violation rows."""

    name: str
    relation: str
    violations: Callable[[], DataFrame]
    severity: str = ERROR


@dataclass(frozen=True)
class RowChecks:
    """Several row-level checks on one relation, counted in a single scan.

    ``conditions`` maps each check name to a condition that is true on a
    failing row; all of them are counted by one aggregate over ``rows``.
    ``counted`` holds the failures by check name if a :class:`WriteCounter`
    has found them already; then nothing is scanned.
    """

    relation: str
    rows: Callable[[], DataFrame]
    conditions: Callable[[], dict]
    severity: str = ERROR
    counted: Mapping[str, int] | None = None

    def expand(self) -> list[Check]:
        return [Check(name, self.relation, self._violations(name), self.severity) for name in self.conditions()]

    def _violations(self, name: str) -> Callable[[], DataFrame]:
        return lambda: self.rows().where(F.coalesce(self.conditions()[name], F.lit(False)))


class WriteCounter:
    """Counts failing rows while they are written, which saves the checks a scan of the stored table.

    :meth:`watch` belongs directly before the write, after the last shuffle:
    there Spark counts each partition once, even if a lost executor makes it
    run a task again. :meth:`failures` is known once the write has ended.
    """

    def __init__(self, conditions: Mapping[str, Column]):
        self._conditions = conditions
        self._seen = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._seen, *[F.count_if(F.coalesce(c, F.lit(False))).alias(name)
                                          for name, c in self._conditions.items()])

    def failures(self) -> dict[str, int]:
        return dict(self._seen.get)


REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def outcome(failures: int | None, severity: str) -> str:
    if failures is None:
        return "skipped"
    if failures == 0:
        return "pass"
    return "warn" if severity == WARN else "error"


def count_failures(checks: Sequence[Check | RowChecks]) -> list[tuple[Check, int]]:
    """Failure count of each check, computed in one Spark job.

    Row-level checks on one relation are counted by a single aggregate (one
    scan); the other checks count their violation rows. All counts are
    unioned into one small relation, so everything runs in one job.
    """
    flat: list[Check] = []
    parts = []
    counts: dict[int, int] = {}
    for item in checks:
        if isinstance(item, RowChecks) and item.counted is not None:
            for check in item.expand():
                counts[len(flat)] = item.counted[check.name]
                flat.append(check)
        elif isinstance(item, RowChecks):
            conds = item.conditions()
            first = len(flat)
            flat.extend(item.expand())
            pairs = [F.struct(F.lit(first + k).alias("i"), F.count_if(F.coalesce(c, F.lit(False))).alias("n"))
                     for k, c in enumerate(conds.values())]
            if pairs:
                parts.append(item.rows().agg(F.array(*pairs).alias("__c")).select(F.inline("__c")))
        else:
            parts.append(item.violations().agg(F.count(F.lit(1)).alias("n")).select(F.lit(len(flat)).alias("i"), "n"))
            flat.append(item)
    if parts:
        counts |= {r["i"]: r["n"] for r in union_all(*parts).collect()}
    return [(c, int(counts.get(i, 0))) for i, c in enumerate(flat)]


def range_violation(col: str, low: float | None, high: float | None, nan_fails: bool = True) -> Column:
    """True where ``col`` is outside ``[low, high]`` (or NaN); NULL passes."""
    c = F.col(col)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    if nan_fails:
        cond = cond | F.isnan(c)
    return F.coalesce(cond, F.lit(False))


def report_rows(results: Sequence[tuple[Check, int | None]]) -> list[tuple]:
    return [(c.name, c.relation, c.severity, n, outcome(n, c.severity)) for c, n in results]


def quality_report(spark: SparkSession, checks: Sequence[Check | RowChecks]) -> DataFrame:
    """One row per check: failures and outcome (pass, warn or error)."""
    return spark.createDataFrame(report_rows(count_failures(checks)), REPORT_SCHEMA)


def build_failed(report_rows_: Sequence[tuple]) -> bool:
    """True when any check ended in error (warnings do not fail a build)."""
    return any(r[4] == "error" for r in report_rows_)
