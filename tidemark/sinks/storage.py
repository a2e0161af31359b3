"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
read from the session. Only a local session without that setting gets a fresh
folder of its own; a cluster session without it is refused, because a
machine-local folder is not visible to every executor.
"""

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_local_base = {}


def shared_base(spark: SparkSession) -> str:
    """The shared folder for job output; also makes it the RDD checkpoint folder."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = sc.applicationId
        if key not in _local_base:
            _local_base[key] = tempfile.mkdtemp(prefix="tidemark-")
        base = _local_base[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows a job has written to ``path`` so far: none before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written_once(path: str, make) -> DataFrame:
    """The table at ``path``: what an earlier run of the job wrote there, else the rows of ``make()``, written now."""
    rows = make()
    stored = read_written(rows.sparkSession, path, rows.schema)
    if stored.isEmpty():
        rows.write.mode("overwrite").parquet(path)
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared base."""
    return f"{shared_base(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
