"""Session settings the jobs rely on, and the shared work folder for written state."""

from __future__ import annotations

import contextlib
import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, SparkSession

# Settings every job needs: day and minute boundaries are UTC, and a JSON object that
# repeats a key keeps the last value instead of failing to parse.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators assume. Safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def conf_scope(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Set ``conf`` for the actions run inside the block, then restore the old values."""
    old = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def built_once(columns: Callable[[], dict[str, Column]]) -> Callable[[], dict[str, Column]]:
    """Keep what ``columns`` builds for as long as the application runs.

    Building a long expression takes longer than running it over a few pages, and jobs
    that repeat small steps would build the same one each time.
    """
    kept: dict[str, dict[str, Column]] = {}

    @functools.wraps(columns)
    def get() -> dict[str, Column]:
        application = SparkSession.active().sparkContext.applicationId
        if application not in kept:
            kept.clear()
            kept[application] = columns()
        return kept[application]

    return get


_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"


def id_filter_conf(spark: SparkSession, expected_ids: int) -> dict[str, str]:
    """Settings that let a join build a runtime bloom filter of ``expected_ids`` keys.

    The filter is sized for the real key count at a 3% false-positive rate, but never
    beyond the session's ``maxNumItems`` / ``maxNumBits`` caps (8 MiB by default), so
    what Spark ships to the tasks has a fixed upper size however large the batch is; a
    batch above the cap only gets a less selective filter. The creation-side limit is
    lifted because building the filter is one extra scan of the batch's key column.
    """
    max_items = int(spark.conf.get(f"{_BLOOM}.maxNumItems", "4000000"))
    max_bits = int(spark.conf.get(f"{_BLOOM}.maxNumBits", "67108864"))
    items = max(1, min(expected_ids, max_items))
    bits = min(max_bits, max(1024, math.ceil(-items * math.log(0.03) / (math.log(2) ** 2))))
    return {
        f"{_BLOOM}.enabled": "true",
        f"{_BLOOM}.creationSideThreshold": "1TB",
        f"{_BLOOM}.expectedNumItems": str(items),
        f"{_BLOOM}.numBits": str(bits),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set by the deployment; jobs write their tables and stream
    checkpoints below it so that a lost executor or a restarted driver finds them. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="eventide-")
    sc.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/eventide/{purpose}/{uuid.uuid4().hex}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    The package is zipped once per application into the driver's temporary folder and
    added with ``addPyFile``, which copies it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventide-"), "eventide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("eventide", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
