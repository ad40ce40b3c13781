"""File and directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted suffixes of entry names starting with ``prefix``, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    names = (entries[index].getPath().getName() for index in range(len(entries)))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Return the numeric suffixes of entries in ``folder`` named ``<prefix><number>``, in ascending order."""
    return sorted(
        int(suffix)
        for suffix in list_suffixes(spark, folder, prefix)
        if suffix.isdigit()
    )


def glob_paths(spark: SparkSession, folder: str, *patterns: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match any of the glob ``patterns``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.globStatus(
        _resolve_hadoop_path(spark, f"{folder}/{{{','.join(patterns)}}}")[1]
    )
    if not entries:
        return []
    # Join the paths in the JVM so that a large listing takes one Py4J call instead of several per entry.
    jvm = spark._jvm
    paths = jvm.scala.Predef.genericWrapArray(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
    ).mkString("\n")
    prefix = f"{fs.makeQualified(hadoop_path).toString()}/"
    return sorted(path.removeprefix(prefix) for path in paths.split("\n"))


def get_file_sizes(spark: SparkSession, folder: str, names: list[str]) -> list[int]:
    """Return the sizes in bytes of the named files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [fs.getFileStatus(hadoop_path.suffix(f"/{name}")).getLen() for name in names]


def move_staged_file(
    spark: SparkSession, path: str, folder: str, epoch_millis: int
) -> None:
    """Move a file the caller staged in this run into ``folder``, setting its modification time to ``epoch_millis``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)
    if not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"cannot move {path} to {folder}")


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller named and wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
