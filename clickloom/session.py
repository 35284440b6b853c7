"""Spark sessions configured for the library's jobs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock, RLock

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # Best sellers and resellers cause join key skew; adaptive query execution splits the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the lookup partitions are small, to avoid sorting the wide rows on the other side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # An action row takes only a few bytes in Parquet, so even a 1 MB split justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # A feature job generates a few hundred distinct code fragments and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile larger methods, so stages with very wide rows run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job adds jars to a session, so all sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = RLock()


def build_session(
    app_name: str = "clickloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `conf`. Results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit. A lock serializes concurrent callers."""
    with _CONF_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in conf}
        try:
            _apply_conf(spark, conf)
            yield
        finally:
            _apply_conf(spark, previous_conf)


class SharedSettings:
    """Reference-counted SQL overrides that threads can use concurrently, reverted when the last one exits the block."""

    def __init__(self, conf: Mapping[str, str]) -> None:
        self._conf = conf
        self._lock = Lock()
        self._users: Counter[SparkSession] = Counter()
        self._before: dict[SparkSession, Mapping[str, str | None]] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._users[spark]:
                self._before[spark] = {
                    key: spark.conf.get(key, None) for key in self._conf
                }
                _apply_conf(spark, self._conf)
            self._users += Counter([spark])
        try:
            yield
        finally:
            with self._lock:
                self._users -= Counter([spark])
                if not self._users[spark]:
                    _apply_conf(spark, self._before.pop(spark))


# Overrides for wide feature tables in any session: keep generated code JIT-compilable and compress the large output.
WIDE_ROW_SETTINGS = SharedSettings(
    {
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.parquet.compression.codec": "zstd",
    }
)


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
