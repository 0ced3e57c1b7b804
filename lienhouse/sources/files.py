"""List directories and read or write small files on any Hadoop-compatible file system."""

import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lienhouse.errors import InvalidInputError


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    name: str
    is_file: bool
    size: int
    modified_millis: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def describe(spark: SparkSession, path: str) -> FileEntry:
    """Return metadata for `path`, raising `InvalidInputError` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise InvalidInputError(f"Not found: {path}")
    return _to_file_entry(fs.getFileStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the files directly in `folder`, sorted by name. The directory must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, describe(spark, folder).path)
    return sorted(
        entry
        for entry in map(_to_file_entry, fs.listStatus(hadoop_path))
        if entry.is_file
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of entries directly in `folder`, or `[]` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, decompressing if needed and stripping any BOM.

    Return an empty string if the file is empty.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    if codec is not None:
        stream = codec.createInputStream(stream)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def read_parquet_dtypes(df: DataFrame) -> list[tuple[str, str]]:
    """Read the dtypes from the Parquet footer of `df`'s first input file, without a Spark job."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if len(paths) == 0:
        return []
    jvm = spark._jvm
    parquet_package = "org.apache.parquet.hadoop"
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(paths[0])
    )
    input_file_class = getattr(jvm, f"{parquet_package}.util.HadoopInputFile")
    reader = getattr(jvm, f"{parquet_package}.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    )
    try:
        parquet_schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    converter = "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
    jvm_schema = getattr(jvm, converter)(spark._jconf).convert(parquet_schema)
    schema = StructType.fromJson(json.loads(jvm_schema.json()))
    return [(field.name, field.dataType.simpleString()) for field in schema]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_file_entry(status) -> FileEntry:
    hadoop_path = status.getPath()
    return FileEntry(
        hadoop_path.toString(),
        hadoop_path.getName(),
        status.isFile(),
        status.getLen(),
        status.getModificationTime(),
    )
