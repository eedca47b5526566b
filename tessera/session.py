"""Session helpers: shared output folders, lineage cuts and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting is on because several feeds have one hot key.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_base(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and
    registered, so tests and laptops work; on a cluster the setting is required,
    because a machine-local folder would vanish with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, so reruns overwrite one output."""
    return "/".join([shared_base(spark), "tessera", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_path(spark, "checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Iterative jobs call this each round so plans do not grow and a lost
    executor does not force a recomputation from the first round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Cuts the lineage as ``checkpoint`` does, in a smaller format; later joins
    see a plain scan, whose skewed partitions adaptive execution can split.
    """
    path = shared_path(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    out.step_folder = path
    return out


def discard(*steps: DataFrame) -> None:
    """Delete the files of ``stored`` tables that nothing reads any more."""
    for df in steps:
        session = df.sparkSession
        folder = session._jvm.org.apache.hadoop.fs.Path(df.step_folder)
        folder.getFileSystem(session._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast-hint ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; above the bound the frame is
    returned unchanged and Catalyst/AQE pick a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it arrived in fewer partitions than cores.

    For CPU-heavy per-row work (regex splits of long texts) on a file that
    Parquet cannot split finely. A large table already arrives in many
    partitions and is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
