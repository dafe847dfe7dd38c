"""File system access for Python tasks on the executors."""

import io
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cached_property, partial
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs

MAX_NAME_BYTES = 255
_CHUNK_BYTES = 2**20


class StorageError(Exception):
    """A file could not be read. Deliberately not an `OSError`, which decoders treat as corrupt data."""


class SharedFolder:
    """A mounted path or an S3, GCS or HDFS URI accessible to all executors. Each task connects once."""

    def __init__(self, root: str):
        self._root = root
        self._is_mounted = root.startswith("file:") or "://" not in root
        # Concurrent requests per task. Each remote request takes tens of milliseconds.
        self.threads = 1 if self._is_mounted else 16

    @property
    def files(self) -> fs.FileSystem:
        """The underlying file system."""
        return self._connection[0]

    def path(self, *parts: str) -> str:
        """Join ``parts`` to the root and return the path in the format its file system expects."""
        return "/".join([self._connection[1], *(part for part in parts if part != ".")])

    def list_files(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and modification time in nanoseconds of each file in a subfolder, non-recursively."""
        if not self._is_mounted:
            entries = self.files.get_file_info(fs.FileSelector(self.path(folder)))
            yield from (
                (entry.base_name, entry.size, entry.mtime_ns)
                for entry in entries
                if entry.is_file
            )
            return
        with os.scandir(self.path(folder)) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    if entry.is_file():
                        yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns

    def open(self, *parts: str, buffer_bytes: int = 2**16) -> BinaryIO:
        """Open a file under the root for random-access reads. I/O failures raise `StorageError`."""
        return io.BufferedReader(
            _StorageReader(
                _wrap_os_errors(self.files.open_input_file, self.path(*parts))
            ),
            buffer_bytes,
        )

    @contextmanager
    def create(self, name: str) -> Iterator[NativeFile]:
        """Yield an output stream to a temporary file, renamed to ``name`` only if the block succeeds."""
        parent = posixpath.dirname(self.path(name))
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        self.files.create_dir(parent)
        stream = self.files.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        )
        try:
            with stream:
                yield stream
            self.files.move(temp_path, self.path(name))
        except Exception:
            self.files.delete_file(temp_path)
            raise

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted:
            return fs.LocalFileSystem(), self._root.removeprefix("file:")
        return fs.FileSystem.from_uri(
            quote(self._root.replace("s3a://", "s3://", 1), safe=":/@")
        )


class _StorageReader(io.RawIOBase):
    def __init__(self, file: NativeFile):
        self._file, self._position = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {
                io.SEEK_SET: 0,
                io.SEEK_CUR: self._position,
                io.SEEK_END: self._file.size(),
            }[whence]
        )
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._file.size() - self._position)
        chunk = (
            _wrap_os_errors(self._file.read_at, num_bytes, self._position)
            if num_bytes > 0
            else b""
        )
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def close(self) -> None:
        self._file.close()
        super().close()


def _wrap_os_errors[Result](func: Callable[..., Result], *args) -> Result:
    try:
        return func(*args)
    except OSError as error:
        raise StorageError(str(error)) from error


def is_plain_name(name: str) -> bool:
    """Return whether a path component is valid, unchanged, as a file or folder name directly under its parent."""
    return (
        name not in ("", ".", "..")
        and "\0" not in name
        and len(name.encode()) <= MAX_NAME_BYTES
    )


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of a stream in chunks of bounded size."""
    return iter(partial(stream.read, _CHUNK_BYTES), b"")
