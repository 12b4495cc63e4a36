"""Row-level data-quality rules: expectations that drop rows and record their counts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lodgepole.functions.values import is_live


@dataclass
class Expectation:
    """A named row predicate whose failing rows are dropped.

    `predicate` must never be NULL (wrap it in coalesce); a NULL would otherwise be
    counted as neither passed nor failed.
    """

    name: str
    predicate: Column
    description: str = ""
    observation: Observation | None = field(default=None, repr=False)

    def counts(self) -> dict[str, int]:
        """Passed and failed row counts of the last action run on the expectation's output."""
        if self.observation is None:
            raise RuntimeError(f"expectation {self.name!r} has not been applied")
        got = self.observation.get
        return {"passed": int(got.get("passed") or 0), "failed": int(got.get("failed") or 0)}


def expect_or_drop(df: DataFrame, expectation: Expectation) -> DataFrame:
    """Keep the rows that pass `expectation` and observe pass and fail counts in the same pass.

    The counts are collected by Spark's observed metrics when the returned DataFrame is
    written or otherwise fully evaluated; no extra job runs over the data.
    """
    obs = Observation(f"{expectation.name}_{uuid.uuid4().hex[:8]}")
    expectation.observation = obs
    observed = df.observe(
        obs,
        F.count_if(expectation.predicate).alias("passed"),
        F.count_if(~expectation.predicate).alias("failed"),
    )
    return observed.where(expectation.predicate)


def expectation_counts(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """One row (expectation, passed_rows, failed_rows) computed as a distributed aggregate."""
    return df.agg(
        F.count_if(predicate).alias("passed_rows"),
        F.count_if(~predicate).alias("failed_rows"),
    ).select(F.lit(name).alias("expectation"), "passed_rows", "failed_rows")


def live_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that are not soft-deleted; rows whose flag is NULL are excluded."""
    return reviews.where(is_live())
