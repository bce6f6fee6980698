"""Reading exports from an object store (S3-compatible) or any file-system root.

An input is named by ``root`` (``s3a://``, ``hdfs://namenode/``,
``file:///data/`` ...), bucket, key prefix and file name. Endpoint and
credentials are supplied at run time as Hadoop settings scoped to the bucket
(``fs.s3a.bucket.<bucket>.*``), so they come from the caller's configuration
and never from code, and several buckets with different credentials can be
read in one session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.exports import read_export
from reelhouse.sources.filesystem import FileSystem

# Run-time settings understood by :func:`configure_bucket`, mapped to the S3A
# per-bucket option each one sets.
S3A_BUCKET_SETTINGS = {
    "endpoint": "endpoint",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "path_style_access": "path.style.access",
    "region": "endpoint.region",
}


def object_uri(root: str, bucket: str, prefix: str, file_name: str) -> str:
    """``<root><bucket>/<prefix>/<file_name>`` with single slashes between parts."""
    base = root if root.endswith("://") else root.rstrip("/") + "/"
    parts = [bucket.strip("/"), prefix.strip("/"), file_name.strip("/")]
    return base + "/".join(p for p in parts if p)


def configure_bucket(spark: SparkSession, bucket: str, settings: Mapping[str, str]) -> None:
    """Apply endpoint and credentials for one bucket to the session's Hadoop configuration."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in settings.items():
        if value is None:
            continue
        option = S3A_BUCKET_SETTINGS.get(key)
        if option is None:
            raise ValueError(f"unknown object-store setting {key!r}")
        conf.set(f"fs.s3a.bucket.{bucket}.{option}", str(value))


def read_object(
    spark: SparkSession,
    root: str,
    bucket: str,
    prefix: str,
    file_name: str,
    kind: str,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one export from a bucket with its declared schema.

    Raises ``FileNotFoundError`` when the object is missing; a wrong
    credential fails inside the file system call. Neither ever yields an
    empty result.
    """
    if settings:
        configure_bucket(spark, bucket, settings)
    uri = object_uri(root, bucket, prefix, file_name)
    if not FileSystem(spark).exists(uri):
        raise FileNotFoundError(uri)
    return read_export(spark, uri, kind)
