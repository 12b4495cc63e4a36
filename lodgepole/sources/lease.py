"""One run at a time across processes that share storage but nothing else.

Every process that wants to run draws a number, one above those it sees, and leaves it as an empty
file in a shared folder.  The lowest number runs.  Files are touched while their owner lives; one
that is not touched for a while has lost its owner and no longer counts.  Only listing and creating
files is needed, so it works on any storage that shows new files at once.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import SparkSession

DRAWING = "drawing"


class Lease:
    """Holds the folder's turn inside a `with` block; others wait until it ends or its owner is gone."""

    def __init__(self, spark: SparkSession, folder: str, seconds: float = 120.0) -> None:
        jvm = spark.sparkContext._jvm
        self.path = jvm.org.apache.hadoop.fs.Path
        self.folder = self.path(folder)
        self.files = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.seconds, self.owner, self.ticket = seconds, uuid.uuid4().hex, ""
        self.released = threading.Event()

    def touch(self, name: str) -> int:
        """Create or renew a file of this owner; returns its time as the storage sees it."""
        path = self.path(self.folder, name)
        self.files.create(path, True).close()
        return self.files.getFileStatus(path).getModificationTime()

    def remove(self, name: str) -> None:
        self.files.delete(self.path(self.folder, name), False)

    def others(self, now: int) -> list[str]:
        """Files of the other owners that are alive."""
        found = []
        for status in self.files.listStatus(self.folder):
            name = status.getPath().getName()
            if not name.endswith(self.owner) and status.getModificationTime() > now - 1000 * self.seconds:
                found.append(name)
        return found

    def __enter__(self) -> Lease:
        # While someone draws, nobody compares numbers: the drawn one could still be the lowest.
        drawing = f"{DRAWING}-{self.owner}"
        now = self.touch(drawing)
        numbers = [int(name.split("-")[0]) for name in self.others(now) if not name.startswith(DRAWING)]
        self.ticket = f"{max(numbers, default=0) + 1:012d}-{self.owner}"
        self.touch(self.ticket)
        self.remove(drawing)
        while any(name.startswith(DRAWING) or name < self.ticket for name in self.others(self.touch(self.ticket))):
            time.sleep(min(0.5, self.seconds / 10))
        self.keeper = threading.Thread(target=self.keep, daemon=True)
        self.keeper.start()
        return self

    def keep(self) -> None:
        while not self.released.wait(self.seconds / 4):
            self.touch(self.ticket)

    def __exit__(self, *error: object) -> None:
        self.released.set()
        self.keeper.join()
        self.remove(self.ticket)
