"""Spark session, run parameters and the shared working folder.

Every job takes its parameters from a :class:`RunConfig` so that the clock,
the lookback and the reference window are explicit and repeatable.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession


def build_session(app_name: str = "lakestrata", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time zone (timestamps carry no zone), adaptive query
    execution with skew-join splitting and partition coalescing, and
    dynamic partition overwrite so that a write replaces only the
    partitions it touches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Apply the session settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_folder(spark: SparkSession) -> str:
    """Folder for checkpoints and job tables: the cluster's ``spark.checkpoint.dir``.

    On a cluster this must be shared storage, so it is read from the session.
    Only a local-mode session without the setting (a laptop or a test) gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="lakestrata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    return f"{shared_folder(spark)}/lakestrata-runs/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of a build.

    ``start_date``/``end_date`` select an explicit backfill window (end
    defaults to start); without them an incremental run reloads
    ``lookback_days`` days before the target's newest date. ``as_of`` anchors
    the indicator reference window and ``now`` the freshness clock.
    """

    lookback_days: int = 3
    start_date: str | None = None
    end_date: str | None = None
    full_refresh: bool = False
    publication_lag_years: int = 2
    coverage_window_years: int = 5
    as_of: dt.date | None = None
    now: dt.datetime | None = None
    warn_after_hours: float = 24.0
    error_after_hours: float = 48.0
    extra: dict = field(default_factory=dict)

    @property
    def window(self) -> tuple[str, str] | None:
        if not self.start_date:
            return None
        return self.start_date, self.end_date or self.start_date

    def reference_date(self) -> dt.date:
        if self.as_of is not None:
            return self.as_of
        if self.start_date:
            return dt.date.fromisoformat(self.start_date)
        return dt.date.today()

    def clock(self) -> dt.datetime:
        return self.now if self.now is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)
