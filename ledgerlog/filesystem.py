"""Path and directory helpers for any Hadoop-compatible file system."""

import re
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlog.session import using_settings


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat brackets and braces as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table to an unescaped ``scheme://host/path``."""
    file_system, hadoop_path = locate(spark, path)
    uri = file_system.resolvePath(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}"


def hadoop_settings(spark: SparkSession) -> dict[str, str]:
    """Return the application's ``spark.hadoop.*`` settings with the prefix removed."""
    spark_conf = spark.sparkContext.getConf().getAll()
    prefix = "spark.hadoop."
    return {
        key.removeprefix(prefix): value
        for key, value in spark_conf
        if key.startswith(prefix)
    }


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing contents."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.writeUTF(text)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it is missing or truncated."""
    file_system, hadoop_path = locate(spark, path)
    with suppress(Py4JJavaError):
        if file_system.exists(hadoop_path):
            with closing(file_system.open(hadoop_path)) as stream:
                return stream.readUTF()
    return None


def folders_holding(spark: SparkSession, parent: str, file_name: str) -> list[str]:
    """List the names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    file_system, pattern = locate(spark, f"{escape_glob(parent)}/*/{file_name}")
    matches = file_system.globStatus(pattern) or []
    return [match.getPath().getParent().getName() for match in matches]


def read_directory_tree(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None,
    **options,
) -> DataFrame:
    """Read a large directory tree, using two listing tasks per core instead of one per subdirectory."""
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return spark.read.load(escape_glob(path), file_format, schema, **options)
