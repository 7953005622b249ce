"""Files in folders and object stores, as the Python code of tasks opens them.

Spark's own readers take an object store's credentials from the Hadoop settings
of the session.  ``store_settings`` reads the same settings on the driver and
tasks are given the result, so that both reach the same buckets.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

S3_SCHEMES = ("s3", "s3a", "s3n")
#: Hadoop's settings of an S3 bucket, and what the file system made here calls them.
S3_SETTINGS = {"access.key": "access_key", "secret.key": "secret_key", "session.token": "session_token",
               "endpoint": "endpoint_override", "endpoint.region": "region"}


def store_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """How the session reaches the store that holds ``path``; empty where nothing is set or needed.

    A bucket's own settings come before general ones.  Keys may lie in a Hadoop credential store.
    """
    scheme, _, rest = path.partition("://")
    if scheme not in S3_SCHEMES:
        return {}
    hadoop, bucket = spark._jsparkSession.sessionState().newHadoopConf(), rest.split("/")[0]
    found = {}
    for key, name in S3_SETTINGS.items():
        value = hadoop.getPassword(f"fs.s3a.bucket.{bucket}.{key}") or hadoop.getPassword(f"fs.s3a.{key}")
        if value:
            found[name] = "".join(value)
    if "://" in found.get("endpoint_override", ""):
        found["scheme"], found["endpoint_override"] = found["endpoint_override"].split("://")
    return found


def locate(path: str, settings: dict[str, str]) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, and the path within it."""
    scheme, mark, rest = path.partition("://")
    if scheme in S3_SCHEMES:
        return (fs.S3FileSystem(**settings), rest) if settings else fs.FileSystem.from_uri(f"s3://{rest}")
    if path.startswith("file:") and not mark:
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def open_file(path: str, settings: dict[str, str]):
    """A file to read, by ranges where the store allows it."""
    store, inner = locate(path, settings)
    return store.open_input_file(inner)
