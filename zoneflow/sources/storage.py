"""Metadata operations on any Hadoop-compatible file system (HDFS, local and so on).

This is the only module that uses Hadoop classes directly. It handles paths and small documents;
row data always goes through Spark's readers and writers.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

_WRITE_CHUNK_BYTES = 1 << 20

# The characters that java.net.URI escapes in a path: spaces, controls and some punctuation.
_UNSAFE_URI_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


class FileEntry(NamedTuple):
    """Status of a file or directory, with a qualified path and modification time in epoch ms."""

    path: str
    is_folder: bool
    size_bytes: int
    modified_millis: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry."""
        return self.name.startswith((".", "_"))


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def encode_path_as_uri(qualified_path: str) -> str:
    """Percent-encode a path to match the URI format of ``_metadata.file_path``."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0], safe=""), qualified_path)


class Storage:
    """File system operations using a Spark session's Hadoop configuration.

    An instance only deletes paths that it created.
    """

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._classes: dict[str, Any] = {}
        self._own_paths: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def root_of(self, path: str) -> str:
        """Return the scheme and authority prefix that :meth:`qualified` uses for ``path``."""
        fs, _ = self._resolve(path)
        return (
            fs.makeQualified(self._java("hadoop.fs.Path")("/")).toString().rstrip("/")
        )

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory's children (including hidden ones) or a single file; empty if absent."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return []
        return self._entries(fs.listStatus(hadoop_path))

    def matching(self, pattern: str) -> list[FileEntry]:
        """List the files and directories that match a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return self._entries(fs.globStatus(hadoop_path))

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's children; empty if it does not exist."""
        return [entry.name for entry in self.entries(directory)]

    def numbers(self, directory: str, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        matching_names = (
            name for name in self.names(directory) if name.startswith(prefix)
        )
        return sorted(int(name.removeprefix(prefix)) for name in matching_names)

    def data_files(self, *paths: str) -> list[FileEntry]:
        """List the given files and, recursively, the non-hidden files in the given directories."""
        files, root_names = [], None
        while paths:
            fs, _ = self._resolve(paths[0])
            entries = self._entries(fs.listStatus(self._locations(paths)))
            root_names = root_names or {path.rpartition("/")[2] for path in paths}
            entries = [
                entry
                for entry in entries
                if entry.name in root_names or not entry.is_hidden
            ]
            files += (entry for entry in entries if not entry.is_folder)
            paths = [entry.path for entry in entries if entry.is_folder]
        return files

    def read_tail(self, path: str, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
        fs, hadoop_path = self._resolve(path)
        size_bytes = fs.getFileStatus(hadoop_path).getLen()
        with closing(fs.open(hadoop_path)) as stream:
            stream.seek(max(size_bytes - num_bytes, 0))
            return bytes(stream.readAllBytes())

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def copy(self, source: str, target: str) -> None:
        """Copy a file to ``target``, which must not exist."""
        copy_args = (*self._resolve(source), *self._resolve(target))
        self._java("hadoop.fs.FileUtil").copy(
            *copy_args, False, False, self._configuration
        )

    @contextmanager
    def draft_beside(self, target: str) -> Iterator[str]:
        """Yield a unique, hidden staging path next to ``target`` and delete it on exit."""
        parent, separator, _ = target.rpartition("/")
        staging_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        self._own_paths.add(staging_path)
        try:
            yield staging_path
        finally:
            self.discard(staging_path)

    @contextmanager
    def new_folder(self, target: str) -> Iterator[str]:
        """Yield a staging path, then atomically rename it to ``target``, which must not exist."""
        with self.draft_beside(target) as staging_path:
            yield staging_path
            self.rename(staging_path, target)
            self._own_paths.add(target)

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a file or directory to ``target``, which must not exist."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._java("hadoop.fs.Path")(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, staging_path: str, target: str) -> None:
        """Move a staged file to ``target``, overwriting it. Readers never see a partial file."""
        fs, hadoop_path = self._resolve(target)
        if not fs.exists(hadoop_path):
            self.rename(staging_path, target)
            return
        rename_enum = self._java("hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        context.rename(self._java("hadoop.fs.Path")(staging_path), hadoop_path, options)

    def read_json(self, path: str, default: Any = None) -> Any:
        """Read a small JSON document, or return ``default`` if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return default
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, path: str, document: Any) -> None:
        """Write or replace a small JSON document."""
        self.write_text(path, json.dumps(document, indent=1) + "\n")

    def write_text(self, path: str, text: str) -> None:
        """Write or replace a small text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write or replace a file of bounded size. Readers never see a partial file."""
        with self.draft_beside(path) as staging_path:
            fs, hadoop_path = self._resolve(staging_path)
            with closing(fs.create(hadoop_path)) as stream:
                for offset in range(0, len(content), _WRITE_CHUNK_BYTES):
                    stream.write(bytes(content[offset : offset + _WRITE_CHUNK_BYTES]))
            self.publish(staging_path, path)

    def discard(self, path: str) -> None:
        """Delete a staging path or directory owned by this instance; raise for any other path."""
        self._own_paths.remove(path)
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def _entries(self, statuses: Any) -> list[FileEntry]:
        """Convert statuses to entries in bulk, since per-status Py4J calls are much slower."""
        if not statuses:
            return []
        iterator_utils = self._java("commons.collections4.IteratorUtils")
        status_list = iterator_utils.toList(iterator_utils.getIterator(statuses))

        def fetch_values(getter_name: str) -> list[str]:
            getter = _status_getter(self._gateway, getter_name)
            values = self._java("commons.collections4.CollectionUtils").collect(
                status_list, getter
            )
            return self._java("hadoop.util.StringUtils").join("\0", values).split("\0")

        properties = map(
            fetch_values, ("getPath", "isDirectory", "getLen", "getModificationTime")
        )
        return [
            FileEntry(path, is_folder == "true", int(size), int(millis))
            for path, is_folder, size, millis in zip(*properties, strict=True)
        ]

    def _locations(self, paths: Sequence[str]) -> Any:
        java_strings = self._java("commons.lang3.StringUtils").split(
            "\0".join(paths), "\0", -1
        )
        return self._java("hadoop.util.StringUtils").stringToPath(java_strings)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._java("hadoop.fs.Path")(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _java(self, name: str) -> Any:
        if name not in self._classes:
            self._classes[name] = getattr(self._gateway.jvm, f"org.apache.{name}")
        return self._classes[name]


@cache
def _status_getter(gateway: Any, name: str) -> Any:
    """Wrap a Hadoop ``FileStatus`` getter in a ``Transformer`` that the JVM can map over a list."""
    invoke = gateway.jvm.java.lang.invoke
    load_class = gateway.jvm.java.lang.Class.forName
    method = load_class("org.apache.hadoop.fs.FileStatus").getMethod(name, None)
    return invoke.MethodHandleProxies.asInterfaceInstance(
        load_class("org.apache.commons.collections4.Transformer"),
        invoke.MethodHandles.publicLookup().unreflect(method),
    )
