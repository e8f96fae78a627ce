"""Write files of independently compressed gzip members and read them back by byte range.

Paths use Arrow filesystems, so they may be local, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from tastevin.sources.folders import locate

_LEVEL = 3


class MemberWriter:
    """Appends gzip members to the file ``name``."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self.name, self._stream = name, stream

    def append(self, content: bytes) -> dict:
        """Write one member and return its ``file``, ``offset`` and ``length``."""
        offset = self._stream.tell()
        length = self._stream.write(gzip.compress(content, _LEVEL, mtime=0))
        return {"file": self.name, "offset": offset, "length": length}


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[MemberWriter]:
    """Yield a writer for a uniquely named file, which stays hidden until it is complete.

    Unique names prevent two attempts of the same task from writing to the same file.
    """
    filesystem, path = locate(folder)
    filesystem.create_dir(path)
    name = uuid.uuid4().hex + suffix
    with filesystem.open_output_stream(
        f"{path}/.{name}", None, buffer_size=1 << 20
    ) as stream:
        yield MemberWriter(name, stream)
    filesystem.move(f"{path}/.{name}", f"{path}/{name}")


def read_members(
    folder: str, locations: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each location (``file``, ``offset``, ``length``) with its content; raise if corrupt."""
    filesystem, path = locate(folder)
    for name, file_locations in groupby(locations, itemgetter("file")):
        with filesystem.open_input_file(f"{path}/{name}") as file:
            for location in file_locations:
                yield location, gzip.decompress(
                    file.read_at(location["length"], location["offset"])
                )
