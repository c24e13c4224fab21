"""Mix sources to tempered weights, in Spark SQL only.

A source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are). The exponent is narrowed down until the mix meets a
target entropy or a limit on how often a document repeats. The largest source
is used once and smaller ones more often, so nothing is lost.

Weights become rows by a permutation: a hash deals every document a place in
its source. Whole passes take all places; the last pass takes places up to the
source's token budget. Each copy also gets a position, so that any stretch of
the ordered mix has about the target weights.

Odd input: a null source is a source of its own; a null or empty text counts
one token; rows that repeat an id share a place; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbline.llm.tables import free_name, written

MOST_REPEATS = 2.0
#: Ranges of places for which tokens are summed, per source.
RANGES = 1024
PLACES = 1 << 62
#: Tokens in a block of the ordered mix.
BLOCK_TOKENS = 1_000_000


def find_exponent(sizes: DataFrame, most_repeats: float | None, entropy: float | None) -> float:
    """The largest exponent whose mix of ``sizes`` (tokens) meets the target: every step tries 32 at once."""
    low, high = 0.0, 1.0
    total, largest = sizes.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return high
    share, exponent = F.col("tokens") / total, F.col("exponent")
    for _ in range(4):
        tried = F.explode(F.array(*[F.lit(low + (high - low) * i / 32) for i in range(33)]))
        power = F.pow(share, exponent)
        mixes = (sizes.withColumn("exponent", tried).groupBy("exponent")
                 .agg(F.sum(power).alias("z"), F.sum(power * exponent * F.log(share)).alias("s"),
                      F.max(F.pow(F.col("tokens") / largest, exponent - 1)).alias("repeats")))
        meets = F.lit(True)
        if most_repeats is not None:
            meets &= F.col("repeats") <= most_repeats
            # Repeats fall as the exponent grows: the smallest that meets the limit mixes most.
            found = mixes.where(meets).agg(F.min("exponent")).first()[0]
            found = high if found is None else found
            low, high = max(low, found - (high - low) / 32), found
        else:
            meets &= F.log("z") - F.col("s") / F.col("z") >= entropy
            found = mixes.where(meets).agg(F.max("exponent")).first()[0]
            found = low if found is None else found
            low, high = found, min(high, found + (high - low) / 32)
    return high if most_repeats is not None else low


def mix_sources(documents: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None,
                seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Repeat the rows of ``documents`` (doc_id, text, source) as the mix asks.

    Give ``most_repeats`` or ``entropy`` (in nats; met as far as the number of
    sources allows). Returns the rows with the struct ``mix`` (epoch, position,
    block, weight), named otherwise if that column exists, and the sources with
    their figures.
    """
    place, mix = free_name(documents, "place"), free_name(documents, "mix")
    rows = documents.withColumn(place, F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2))
    spots = F.floor(F.col(place) / (PLACES // RANGES)).cast("int")
    tokens = F.greatest(F.size(F.split(F.coalesce("text", F.lit("")), r"\s+")), F.lit(1))

    ranges = written(rows.groupBy("source", spots.alias("spot")).agg(F.sum(tokens).alias("tokens")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sizes, most_repeats, entropy)
    total, largest = sizes.agg(F.sum("tokens"), F.max("tokens")).first()
    repeats = F.pow(F.col("tokens") / F.lit(largest), F.lit(exponent - 1))
    sizes = (sizes.withColumn("repeats", repeats).withColumn("passes", F.floor("repeats"))
             .withColumn("budget", (F.col("repeats") - F.col("passes")) * F.col("tokens")))

    # The range in which a source's last pass ends, then the place.
    upto = Window.partitionBy("source").orderBy("spot")
    ends = (ranges.withColumn("upto", F.sum("tokens").over(upto)).withColumnRenamed("source", "of").alias("r")
            .join(sizes.select("source", "budget"), F.expr("source <=> of"))
            .where("upto > budget AND upto - tokens <= budget")
            .select("of", "spot", (F.col("budget") - F.col("upto") + F.col("tokens")).alias("left")))
    reached = Window.partitionBy("of").orderBy(place)
    last = (rows.select("source", place, tokens.alias("size"), spots.alias("at"))
            .join(ends, F.expr("source <=> of AND at = spot"))
            .withColumn("sum", F.sum("size").over(reached)).where("sum <= left")
            .groupBy("of").agg(F.max(place).alias("last")))
    plan = (sizes.join(ends.select(F.col("of").alias("e"), "spot"), F.expr("source <=> e"), "left")
            .join(last, F.expr("source <=> of"), "left")
            .withColumn("last", F.coalesce("last", F.col("spot") * F.lit(PLACES // RANGES) - 1, F.lit(-1)))
            .select("source", "tokens", "repeats", "passes", "last"))
    plan = written(plan, "mix-plan")

    mixed = plan.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 1.0
    blocks = math.ceil(mixed / BLOCK_TOKENS)
    figures = F.struct(*[F.col(c) for c in plan.columns]).alias(mix)
    copies = F.col(f"{mix}.passes") + (F.col(place) <= F.col(f"{mix}.last")).cast("int")
    epoch = free_name(documents, "epoch")
    # A last pass that reaches a little further than its share of places ends with the mix.
    position = F.least((F.col(epoch) + F.col(place) / PLACES) / F.col(f"{mix}.repeats"), F.lit(1 - 1e-9))
    dealt = (rows.join(plan.select(figures), F.col("source").eqNullSafe(F.col(f"{mix}.source")))
             .withColumn(epoch, F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)))
             .withColumn(mix, F.struct(F.col(epoch).cast("int").alias("epoch"), position.alias("position"),
                                       F.floor(position * blocks).alias("block"),
                                       (F.col(f"{mix}.tokens") * F.col(f"{mix}.repeats") / mixed).alias("weight"))))
    return dealt.select(*[F.col(f"`{c}`") for c in documents.columns], mix), plan
