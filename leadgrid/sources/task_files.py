"""File system access for Python code running in Spark tasks."""

from pyarrow import fs as arrow_fs


def locate(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and a path within it."""
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
