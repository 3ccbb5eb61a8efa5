"""Wrappers for JVM APIs that PySpark does not expose in Python."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the size of the DataFrame's input files, or a very large value if unknown. Does not trigger a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Return whether Spark's regular expression functions accept the pattern."""
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    except IllegalArgumentException:
        return False
    return True


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_name(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry. Raises ``OSError`` if the target exists or the rename fails."""
        source = self._new_path(self._path, old_name)
        target = self._new_path(self._path, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")
