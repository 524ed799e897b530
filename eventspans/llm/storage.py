"""Binary file I/O. Spark lists the files, and tasks read or write them in chunks through Arrow file systems."""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the `path` (a URI) and `length` of the non-empty files in `folder` that match `pattern`."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.selectExpr("_metadata.file_path AS path", "length")


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, so tasks do not depend on Spark's defaults or working directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toString()
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file under the URI `folder`, and return its URI and output stream.

    The file name is random, so two task attempts never write to the same file.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return uri, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop URIs leave non-ASCII characters unescaped and use the s3a scheme for S3.
    return FileSystem.from_uri(quote(uri, safe=":/%@").replace("s3a://", "s3://", 1))
