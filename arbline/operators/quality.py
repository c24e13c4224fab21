"""Raw archive quality: per archive day, how many lines arrived, how many were
distinct, how many were not JSON objects, and how many the jobs reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbline.operators.decode import with_rejection

c = F.col


def quality_report(kind: str, archive: DataFrame) -> DataFrame:
    """``kind, dt, lines, distinct_lines, unparsable, rejected``.

    Lines are told apart by a fingerprint (two independent hashes and the
    length, about 116 bits), so the shuffle carries a few bytes per distinct
    line rather than the whole archive; two different lines of one day sharing
    all three is vanishingly unlikely even at 10^12 lines a day. The archive is
    read and parsed once: equal lines are judged alike, so their counts add up."""
    fingerprint = [F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), F.length("line").alias("length")]
    distinct = with_rejection(kind, archive).groupBy("dt", *fingerprint).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(c("reason") == "unparsable").alias("unparsable"),
        F.count("reason").alias("rejected"))
    return distinct.groupBy("dt").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("unparsable").alias("unparsable"), F.sum("rejected").alias("rejected")) \
        .select(F.lit(kind).alias("kind"), "dt", "lines", "distinct_lines", "unparsable", "rejected")
