"""Copy files byte for byte on executors. Spark's writers cannot: they generate file names and add line endings."""

from __future__ import annotations

import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_BYTES = 8 << 20


class FileSystemCache(dict):
    """Caches one file system client per scheme and host, created on first use."""

    def locate(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve a fully qualified URI to a file system client and the path within that file system."""
        if uri.startswith("file:"):
            return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip(
                "/"
            )
        scheme, _, host_and_path = uri.partition("://")
        host, _, path = host_and_path.partition("/")
        if (scheme, host) not in self:
            self[scheme, host] = pyarrow.fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}://{host}/"
            )
        file_system, base_path = self[scheme, host]
        return file_system, posixpath.join(base_path, path)


def with_file_checksums(files: DataFrame) -> DataFrame:
    """Add the ``content_md5`` of the file at ``source_address``. Files are read in blocks, so they can be any size."""

    @arrow_udf("string")
    def compute_checksums(uris: pa.Array) -> pa.Array:
        file_systems, digests = FileSystemCache(), []
        for uri in uris.to_pylist():
            file_system, path = file_systems.locate(uri)
            with file_system.open_input_file(path) as stream:
                digests.append(hashlib.file_digest(stream, "md5").hexdigest())
        return pa.array(digests, pa.string())

    return files.withColumn("content_md5", compute_checksums("source_address"))


def store_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content``, or the file at its ``source_address``, to ``<root>/<object_path>``.

    Each file is written to a hidden temporary path and then renamed, so a failed or retried task leaves no partial
    file at the destination.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystemCache()
        for batch in batches:
            for row in batch.to_pylist():
                file_system, path = file_systems.locate(f"{root}/{row['object_path']}")
                folder = posixpath.dirname(path)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with _open_input_file(
                    row, file_systems
                ) as source, file_system.open_output_stream(temp_path) as target:
                    shutil.copyfileobj(source, target, _BLOCK_BYTES)
                file_system.move(temp_path, path)
            yield batch.select(["object_path"])

    payload = (
        col("content").cast("binary")
        if "content" in files.columns
        else col("source_address")
    )
    written_df = files.select("object_path", payload).mapInArrow(
        write_files, "object_path string"
    )
    written_df.write.format("noop").mode("append").save()


def _open_input_file(row: dict, file_systems: FileSystemCache) -> pa.NativeFile:
    if "content" in row:
        return pa.BufferReader(row["content"])
    file_system, path = file_systems.locate(row["source_address"])
    return file_system.open_input_file(path)
