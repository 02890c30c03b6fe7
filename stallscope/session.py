"""Where jobs keep their own output: snapshots, stores, stream checkpoints.

Every job writes below the folder the cluster names in ``spark.checkpoint.dir`` (shared
storage on a cluster).  Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="stallscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{scratch_root(spark)}/stallscope/{name}/{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A stable folder shared by every run of ``name`` (snapshots, stores)."""
    return f"{scratch_root(spark)}/stallscope/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def default_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range splits."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Used where several jobs read the same derived table (counts, range sketches and
    the final result), so its plan runs once and task retries read stable rows.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Upper bound, in bytes, of one Arrow batch handed to a Python stage.  Video and clip rows
# are megabytes each, so a row-count bound alone could hand one worker gigabytes.
ARROW_BATCH_BYTES = 8 * 1024 * 1024
ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


# Rows per vectorized Parquet batch when a scan reads video bytes or clip tensors.  A long clip takes
# ten megabytes and more, twice that while the batch grows; narrow scans are no slower with few rows.
WIDE_READER_ROWS = 8
READER_BATCH_KEY = "spark.sql.parquet.columnarReaderBatchSize"

# Rows that a Parquet writer takes before it first looks at the size of a page.  It holds them all,
# and by default these are 100, which would be a gigabyte of long clips in each task.
WRITER_ROWS = 1
WRITER_CHECK_KEY = "parquet.page.size.row.check.min"


def bound_wide_rows(spark: SparkSession) -> None:
    """Keep batches and pages of megabyte-sized rows small, unless the session sets its own bounds.

    The vectorized Parquet reader fills 4,096 rows per batch by default, Arrow batches for
    Python stages are bounded only by row count and a Parquet page takes 100 rows at least;
    with video rows of a few megabytes each of them would hold gigabytes per task.
    """
    if spark.conf.get(READER_BATCH_KEY, None) is None:
        spark.conf.set(READER_BATCH_KEY, str(WIDE_READER_ROWS))
    if spark.conf.get(ARROW_BATCH_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_KEY, str(ARROW_BATCH_BYTES))
    if spark.conf.get(WRITER_CHECK_KEY, None) is None:
        spark.conf.set(WRITER_CHECK_KEY, str(WRITER_ROWS))


def prepare_python_stages(spark: SparkSession) -> None:
    """Ship this package to Python workers and bound the batches they receive."""
    bound_wide_rows(spark)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs with Arrow batch functions reference this package's modules by name, so the
    workers need them.  When the package already travels with ``--py-files`` nothing
    happens; otherwise it is zipped into the shared job folder (any file system Hadoop
    can write) and added with ``addPyFile``, which ships it to every executor.
    """
    import io
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_stallscope_shipped", False):
        return
    pkg = Path(__file__).resolve().parent
    if pkg.parent.suffix == ".zip" or "stallscope" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        sc._stallscope_shipped = True
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for f in sorted(pkg.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, os.path.join("stallscope", f.relative_to(pkg).as_posix()))
    target = f"{scratch_root(spark)}/stallscope-code/{uuid.uuid4().hex}/stallscope.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target)
    sc._stallscope_shipped = True


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file at ``path`` (replacing it) on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
