"""Round-by-round state for the iterative jobs.

Every iterative operator (control-set expansion, pruning, contraction,
pointer doubling, component labelling) keeps its loop state as Parquet
folders under the session's checkpoint directory. Writing each round:

* cuts the lineage, so plans and Catalyst's size estimates do not grow with
  the number of rounds;
* survives the loss of executors, because the state lives in shared storage
  instead of executor memory;
* lets a stopped job resume from its last completed round, if its state has a
  folder of its own (:func:`use_state_dir`): there a run is named after the
  job, its parameters and the files it reads, with their sizes and times, and
  a small progress table records which rounds are complete.

Without such a folder every run keeps to a new one, so that runs at the same
time never meet.

The checkpoint directory is read from the session (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``). A session without one gets a new folder in
its default file system, which has to be a shared one on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Part of every state folder's name; changes whenever the layout of round
# state changes, so a run never resumes from state it cannot read.
STATE_VERSION = 5

_state_dir: str | None = None


class RoundLimitError(RuntimeError):
    """An iterative job reached its round limit before its fixpoint."""


def use_state_dir(path: str | None) -> None:
    """Keep the state of iterative jobs under ``path`` and resume the stopped ones
    found there. One run at a time may use it; ``None`` goes back to new folders
    under the session's checkpoint directory."""
    global _state_dir
    _state_dir = path


def checkpoint_root(spark: SparkSession) -> str:
    """Where iterative jobs keep their state.

    The configured ``spark.checkpoint.dir`` itself, not the per-application
    folder Spark creates inside it, so a restarted application finds the
    rounds an earlier one completed.
    """
    if _state_dir:
        return _state_dir.rstrip("/")
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        fs = sc._jvm.org.apache.hadoop.fs
        store = fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if store.getUri().getScheme() == "file" and not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder for their state"
            )
        sc.setCheckpointDir(store.makeQualified(fs.Path(f"/tmp/holdnet-state-{uuid.uuid4().hex}")).toString())
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fingerprint(*frames: DataFrame) -> str:
    """Identity of the inputs: their analysed plans and the files they read.

    Files count with size and modification time, so a table that was replaced
    in place is another input. Every folder is listed once.
    """
    parts, folders = [], {}
    for df in frames:
        sc = df.sparkSession.sparkContext
        conf, path_of = sc._jsc.hadoopConfiguration(), sc._jvm.org.apache.hadoop.fs.Path
        parts.append(str(df.semanticHash()))
        for file in sorted(df.inputFiles()):
            folder = file.rpartition("/")[0]
            if folder not in folders:
                path = path_of(sc._jvm.java.net.URI(folder))
                folders[folder] = {
                    st.getPath().toUri().getPath(): (st.getLen(), st.getModificationTime())
                    for st in path.getFileSystem(conf).listStatus(path)
                }
            parts.append(f"{file}{folders[folder].get(sc._jvm.java.net.URI(file).getPath())}")
    return "|".join(parts)


class _Markers:
    """Completed-round markers as empty files named ``r<round>[_<stat><value>...]``.

    Uses the Hadoop FileSystem of the session's JVM, so a marker costs one
    metadata call instead of a Spark job; without a JVM gateway the markers
    are kept as a small Parquet table instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        try:
            jvm = spark.sparkContext._jvm
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            self._path = jvm.org.apache.hadoop.fs.Path
            self._fs = self._path(folder).getFileSystem(conf)
        except Exception:
            self._fs = None

    def read(self) -> list[dict]:
        if self._fs is None:
            try:
                return [r.asDict() for r in self.spark.read.parquet(self.folder).collect()]
            except AnalysisException:
                return []
        folder = self._path(self.folder)
        if not self._fs.exists(folder):
            return []
        out = []
        for st in self._fs.listStatus(folder):
            name = st.getPath().getName()
            if not name.startswith("r"):
                continue
            row = {}
            for part in name.split("_"):
                head = part.rstrip("-0123456789")
                val = part[len(head):]
                row["round" if head == "r" else head] = None if val == "" else int(val)
            out.append(row)
        return out

    def add(self, row: dict) -> None:
        if self._fs is None:
            cols = list(row)
            schema = ", ".join(f"{c} bigint" for c in cols)
            self.spark.createDataFrame([tuple(row[c] for c in cols)], schema).write.mode(
                "append"
            ).parquet(self.folder)
            return
        name = "_".join(
            ("r" if k == "round" else k) + ("" if v is None else str(v)) for k, v in row.items()
        )
        self._fs.create(self._path(f"{self.folder}/{name}"), True).close()


class Rounds:
    """The state folder of one run of an iterative job.

    Under :func:`use_state_dir`, ``resume=True`` picks up the rounds that a stopped
    run with the same job name, parameters and inputs completed. Any other run
    starts a new folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        params: dict,
        inputs: tuple[DataFrame, ...] = (),
        resume: bool = True,
        root: str | None = None,
    ):
        self.spark = spark
        resume = resume and _state_dir is not None
        if resume:
            key = f"v{STATE_VERSION}#" + repr(sorted(params.items())) + "#" + fingerprint(*inputs)
            digest = hashlib.sha1(key.encode()).hexdigest()[:20]
        else:
            digest = uuid.uuid4().hex
        self.path = f"{(root or checkpoint_root(spark))}/{job}-{digest}"
        self._markers = _Markers(spark, f"{self.path}/_progress")
        self._progress = [] if not resume else None

    def _dir(self, rnd: int, name: str) -> str:
        return f"{self.path}/{name}/round={rnd}"

    def progress(self) -> list[dict]:
        """Completed rounds with the statistics recorded for them, in order."""
        if self._progress is None:
            self._progress = sorted(self._markers.read(), key=lambda r: r["round"])
        return self._progress

    def last(self) -> dict | None:
        """The latest completed round (negative rounds hold set-up facts, not rounds)."""
        done = [r for r in self.progress() if r["round"] >= 0]
        return done[-1] if done else None

    def write(self, rnd: int, name: str, df: DataFrame, reread: bool = True) -> DataFrame | None:
        """Materialise one frame of a round and return it read back from storage."""
        path = self._dir(rnd, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path) if reread else None

    def read(self, rnd: int, name: str) -> DataFrame:
        return self.spark.read.parquet(self._dir(rnd, name))

    def read_upto(self, rnd: int, name: str, after: int = -1) -> DataFrame:
        """Union of an append-only frame over the rounds after ``after`` up to ``rnd``
        (partition column ``round``). Folders of rounds up to ``after`` are not even listed."""
        if after >= 0:
            folders = [self._dir(k, name) for k in range(after + 1, rnd + 1)]
            return self.spark.read.option("basePath", f"{self.path}/{name}").parquet(*folders)
        return (
            self.spark.read.option("basePath", f"{self.path}/{name}")
            .parquet(f"{self.path}/{name}")
            .where(F.col("round") <= rnd)
        )

    def complete(self, rnd: int, **stats) -> None:
        """Mark a round complete; only then is it visible to a resuming run."""
        row = {"round": int(rnd), **{k: (None if v is None else int(v)) for k, v in stats.items()}}
        self._markers.add(row)
        if self._progress is not None:
            self._progress.append(row)
