"""List and open log files on executors.

Spark's file sources skip names that start with a dot or an underscore, and hold the entire listing
in one process. Log files can have any name and be very numerous, so tasks list and open them with
PyArrow, using the location and settings from the session's Hadoop configuration.
"""

import os
import posixpath
import sys
import time
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files have a size. A null size marks a directory that has not been listed yet.
ENTRIES_SCHEMA = pa.schema({"uri": pa.string(), "size_bytes": pa.int64()})

# Maps Hadoop S3A configuration keys to PyArrow option names.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.assumed.role.arn": "role_arn",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}
_ENTRIES_PER_BATCH = 10_000

# Magic bytes of the ``.NAME.crc`` sidecar file that Hadoop writes for the file ``NAME``.
_CHECKSUM_HEADER = b"crc\0"


@dataclass(frozen=True)
class Storage:
    """Accesses files by unescaped ``scheme://host/path`` URIs."""

    hadoop_settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    _clients: dict = field(default_factory=dict, init=False, repr=False)

    def _connect(self, scheme: str, host: str) -> tuple[fs.FileSystem, str]:
        """Return a filesystem client and the path prefix it requires."""
        settings = self.hadoop_settings
        if scheme in ("s3", "s3a"):
            options = {
                option: settings[key]
                for key, option in _S3_OPTIONS.items()
                if key in settings
            }
            return fs.S3FileSystem(**options), host
        if scheme in ("file", "gs", "abfs", "abfss"):
            client, prefix = fs.FileSystem.from_uri(f"{scheme}://{host}/")
            return client, prefix.rstrip("/")
        return (
            fs.HadoopFileSystem(f"{scheme}://{host}", 0, extra_conf=dict(settings)),
            "",
        )

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition("://")
        host, _, path = rest.partition("/")
        if (scheme, host) not in self._clients:
            self._clients[scheme, host] = self._connect(scheme, host)
        client, prefix = self._clients[scheme, host]
        return client, f"{prefix}/{path}"

    def open(self, uri: str) -> BinaryIO:
        """Open a file for reading and seeking."""
        client, path = self._locate(uri)
        return client.open_input_file(path)

    def _holds_checksums(self, uri: str) -> bool:
        with self.open(uri) as raw:
            return raw.read(len(_CHECKSUM_HEADER)) == _CHECKSUM_HEADER

    def entries(self, directory: str) -> Iterator[tuple[str, int | None]]:
        """Yield ``ENTRIES_SCHEMA`` rows, skipping Hadoop checksum files and directory symlinks.

        Following a symlink such as ``latest`` would list its files twice. File symlinks are kept.
        """
        client, path = self._locate(directory)
        listing = client.get_file_info(fs.FileSelector(path, allow_not_found=True))
        entries_by_name = {posixpath.basename(entry.path): entry for entry in listing}
        checksum_names = {f".{name}.crc" for name in entries_by_name}
        supports_symlinks = isinstance(client, fs.LocalFileSystem)
        for name, entry in entries_by_name.items():
            uri = f"{directory}/{name}"
            if entry.type == fs.FileType.Directory:
                if not (supports_symlinks and os.path.islink(entry.path)):
                    yield uri, None
            elif entry.is_file and not (
                name in checksum_names and self._holds_checksums(uri)
            ):
                yield uri, entry.size

    def walk(
        self, timeout_seconds: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List all input directories, recursing until the timeout. Emit unvisited ones as entries."""
        deadline = time.monotonic() + timeout_seconds
        for batch in batches:
            pending_dirs, n_listed, entries = deque(batch["uri"].to_pylist()), 0, []
            while pending_dirs:
                for uri, size in self.entries(pending_dirs.popleft()):
                    if size is None:
                        pending_dirs.append(uri)
                    else:
                        entries.append((uri, size))
                n_listed += 1
                if n_listed >= len(batch) and time.monotonic() >= deadline:
                    entries += [(uri, None) for uri in pending_dirs]
                    pending_dirs.clear()
                if len(entries) >= (_ENTRIES_PER_BATCH if pending_dirs else 1):
                    yield pa.record_batch(list(zip(*entries)), schema=ENTRIES_SCHEMA)
                    entries = []
