"""Access to named files in shared storage from within tasks, which Spark's built-in writers do not support."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile, fs

_FOLDER_RENAME_FILESYSTEMS = ("local", "hdfs")


class Folder:
    """A folder at a fully qualified, Spark-style URI. All paths are relative to the folder."""

    def __init__(self, location: str):
        self._files, self._root = fs.FileSystem.from_uri(
            quote(location.replace("s3a://", "s3://", 1), safe=":/@")
        )

    def create(self, path: str) -> None:
        self._files.create_dir(f"{self._root}/{path}")

    def status(self, path: str) -> fs.FileInfo:
        return self._files.get_file_info(f"{self._root}/{path}")

    def entries(self, path: str, recursive: bool) -> list[tuple[str, fs.FileInfo]]:
        """List (path, status) for each entry in a subfolder, including hidden ones. Empty if it does not exist."""
        selector = fs.FileSelector(
            f"{self._root}/{path}", allow_not_found=True, recursive=recursive
        )
        return [
            (status.path[len(self._root) + 1 :], status)
            for status in self._files.get_file_info(selector)
        ]

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(f"{self._root}/{path}")

    def read(self, path: str) -> str | None:
        """Read a small file as text, or return None if it does not exist."""
        try:
            with self.open(path) as file:
                return file.read().decode()
        except FileNotFoundError:
            return None

    def write(self, path: str, content: bytes, drafts: str | None = None) -> None:
        """Write a file atomically. A failed task may leave a hidden temp file in `drafts` or next to the target."""
        self.create(dirname(path))
        temp_path = f"{self._root}/{drafts or dirname(path)}/_draft-{uuid4().hex}"
        with self._files.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        self._files.move(temp_path, f"{self._root}/{path}")

    def move(self, source: str, target: str) -> None:
        """Move a folder with an atomic rename where supported, otherwise file by file in name order."""
        if self._files.type_name in _FOLDER_RENAME_FILESYSTEMS:
            self.create(dirname(target))
            self._files.move(f"{self._root}/{source}", f"{self._root}/{target}")
            return
        self.create(target)
        files = self._files.get_file_info(fs.FileSelector(f"{self._root}/{source}"))
        for file in sorted(files, key=lambda info: info.base_name):
            self._files.move(file.path, f"{self._root}/{target}/{file.base_name}")

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the context exits."""
        path = f"incoming-{uuid4().hex}"
        self.create(path)
        try:
            yield path
        finally:
            self._files.delete_dir(f"{self._root}/{path}")
