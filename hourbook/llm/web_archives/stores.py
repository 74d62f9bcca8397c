"""File I/O for use inside tasks, since Spark's readers do not support byte-range access."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for reading byte ranges."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to an Arrow filesystem and path."""
    scheme, _, rest = (
        ("file", "", path) if path.startswith("/") else path.partition(":")
    )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
