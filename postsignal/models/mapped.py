"""Memory-mapped files in the shared folder, for read-only arrays that are reused across hundreds of passes.

Spark copies a cached block to the Python worker on every pass, however little of it is needed. Storing only a file
reference in the block leaves caching to the OS page cache. Like a checkpoint, the file also survives executor loss.
"""

from __future__ import annotations

import mmap
import pickle
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import SparkSession

from postsignal.session import scratch_folder

Value = TypeVar("Value")

ALIGNMENT = 64


class InlineValue(NamedTuple, Generic[Value]):
    """A value stored directly in its block."""

    value: Value

    def open(self) -> Value:
        return self.value


class MemoryMappedValue(NamedTuple, Generic[Value]):
    """A pickled value whose array buffers are stored out-of-band in the file at ``path``, at byte ranges ``spans``."""

    path: str
    pickled: bytes
    spans: list[slice]

    @classmethod
    def write(cls, value: Value, folder: str) -> MemoryMappedValue[Value]:
        """Write the value's buffers to a new file. Each task attempt gets its own, so retries do not affect readers."""
        path = Path(folder, uuid.uuid4().hex)
        buffers = []
        spans = []
        pickled = pickle.dumps(
            value, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
        )
        path.parent.mkdir(exist_ok=True)
        with path.open("xb") as file:
            for buffer in buffers:
                file.write(bytes(ALIGNMENT - file.tell() % ALIGNMENT))
                start = file.tell()
                spans.append(slice(start, start + file.write(buffer.raw())))
        return cls(str(path), pickled, spans)

    def open(self) -> Value:
        with open(self.path, "rb") as file:
            content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        return pickle.loads(
            self.pickled, buffers=[content[span] for span in self.spans]
        )


@contextmanager
def mapping_folder(spark: SparkSession) -> Iterator[str | None]:
    """Yield a temporary folder for mapped files, removed on exit, or None if the shared folder is not mounted."""
    folder, is_mounted = re.subn("^file:/+", "/", scratch_folder(spark, "mapped"))
    try:
        yield folder if is_mounted else None
    finally:
        if is_mounted:
            shutil.rmtree(folder, ignore_errors=True)
