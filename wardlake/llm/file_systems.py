"""Resolve Spark paths to Arrow file systems for Python code running on executors."""

import re

from pyarrow import fs


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a Hadoop path, and the path within that file system."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return file_system, root.rstrip("/") + uri_path
