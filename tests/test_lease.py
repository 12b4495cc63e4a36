"""Turns on shared storage: one holder at a time, and none held by a dead owner."""

from __future__ import annotations

import os
import threading
import time

from lodgepole.sources.lease import Lease


def test_one_holder_at_a_time(spark, scratch_dir):
    inside, most, runs = [], [], []

    def run(number: int) -> None:
        with Lease(spark, scratch_dir, seconds=20):
            inside.append(number)
            most.append(len(inside))
            time.sleep(0.05)
            inside.remove(number)
            runs.append(number)

    threads = [threading.Thread(target=run, args=(i,)) for i in range(8)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join(60)
    assert sorted(runs) == list(range(8)) and max(most) == 1


def test_a_dead_owner_loses_its_turn(spark, scratch_dir):
    dead = Lease(spark, scratch_dir, seconds=2)
    dead.touch(f"{1:012d}-{dead.owner}")
    start = time.time()
    with Lease(spark, scratch_dir, seconds=2):
        assert time.time() - start > 1


def test_a_living_owner_keeps_its_turn(spark, scratch_dir):
    got = threading.Event()

    def wait() -> None:
        with Lease(spark, scratch_dir, seconds=1):
            got.set()

    with Lease(spark, scratch_dir, seconds=1):
        thread = threading.Thread(target=wait)
        thread.start()
        assert not got.wait(3)
    assert got.wait(10)
    thread.join()
    assert not [name for name in os.listdir(scratch_dir) if not name.startswith(".")]
