"""Sample a corpus so that its sources, languages and topics get target
shares of the tokens.

Iterative proportional fitting scales the token weight of every (source,
language, topic) cell to one marginal after the other until all agree.  The
ratio of a cell's fitted weight to its tokens is the rate at which its
documents are wanted.  As no document is taken twice, targets far from today's
shares leave fewer tokens: given targets are met and the kept share follows,
while default targets are as even as the kept share allows.  Documents are only ever aggregated to
cells, and all of it is built-in DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table
from reelflow.operators.tables import materialize

DIMENSIONS = ("source", "lang", "topic")
#: Rows up to which the table of cell rates is sent to every executor.
BROADCAST_CELLS = 20_000


def topic_of(text: Column) -> Column:
    """A coarse topic by the form of the text: markup, legal notices, short
    notes or prose.  Plain substring tests, as they run over every text."""

    def any_of(*words: str) -> Column:
        return reduce(Column.__or__, [F.contains(text, F.lit(word)) for word in words])

    return (
        F.when(any_of("</", "/>", " | ", ");"), "markup")
        .when(any_of("icense", "icence", "opyright", "ights reserved"), "legal")
        .when(F.octet_length(text) < 500, "note")
        .otherwise("prose")
    )


def token_count(text: Column) -> Column:
    """A quarter of the bytes, rounded up: close to the number of subword
    tokens, without reading the text; 0 for null and empty texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def even_targets(cells: DataFrame, power: float = 0.5) -> DataFrame:
    """Target shares (dimension, value, share) between today's shares (power
    1) and equal ones (power 0)."""
    tables = []
    for dimension in DIMENSIONS:
        totals = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("wanted"))
        whole = totals.agg(F.sum("wanted").alias("whole"))
        tables.append(totals.join(F.broadcast(whole)).select(F.lit(dimension).alias("dimension"), "value", (F.col("wanted") / F.col("whole")).alias("share")))
    return reduce(DataFrame.union, tables)


def rake(cells: DataFrame, targets: DataFrame, rounds: int = 50, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with a column ``weight`` whose
    sums match the target shares of each dimension, and add up to 1.

    A value without a target keeps its weight.  Targets that contradict each
    other are met as far as the last round brings them.  Each round is
    written to the shared checkpoint folder.
    """
    whole = cells.agg(F.sum("tokens").alias("whole"))
    fitted = cells.join(F.broadcast(whole)).withColumn("weight", F.col("tokens") / F.col("whole")).drop("whole")
    for dimension in DIMENSIONS:
        own = targets.where(F.col("dimension") == dimension)
        fitted = fitted.join(own.select(F.col("value").alias(dimension), F.col("share").alias(f"share_{dimension}")), dimension, "left")
    fitted = materialize(fitted)
    few = fitted.count() <= BROADCAST_CELLS
    if few:  # in one partition, rounds need no exchange
        fitted = materialize(fitted.coalesce(1))
    errors = [f"error_{dimension}" for dimension in DIMENSIONS]
    for _ in range(rounds):
        for dimension in DIMENSIONS:
            sums = fitted.groupBy(dimension).agg(F.sum("weight").alias("now"))
            if few:  # nor broadcasts, which would pile up on the driver
                sums = sums.hint("merge")
            factor = F.coalesce(F.try_divide(f"share_{dimension}", "now"), F.lit(1.0))
            fitted = (
                fitted.join(sums, dimension)
                .withColumn("weight", F.col("weight") * factor).withColumn(f"error_{dimension}", F.abs(factor - 1)).drop("now")
            )
        fitted = materialize(fitted)
        worst = fitted.agg(F.max(F.greatest(*errors))).first()[0]
        fitted = fitted.drop(*errors)
        if worst is None or worst < tolerance:
            break
    return fitted.drop(*[f"share_{dimension}" for dimension in DIMENSIONS])


def _scale(cells: DataFrame, keep: float) -> float:
    """The factor that turns rates into probabilities (at most 1) whose
    expected tokens are the share ``keep``, found on a narrowing grid."""
    low, high = -20.0, 40.0
    for _ in range(4):
        grid = [low + (high - low) * i / 32 for i in range(33)]
        sums = [F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("rate") * 2.0**g)) / F.sum("tokens") for g in grid]
        kept = [k or 0.0 for k in cells.agg(*[s.alias(f"g{i}") for i, s in enumerate(sums)]).first()]
        at = next((i for i, k in enumerate(kept) if k >= keep), 32)
        low, high = grid[max(0, at - 1)], grid[at]
    return 2.0**high


def sampling_rates(cells: DataFrame, targets: DataFrame | None, keep: float) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with the ``probability`` of
    their documents.

    With ``targets``, the expected sample has these shares and the share
    ``keep`` of the tokens, or less where a cell is too small for more.
    Without them, it has the share ``keep``, and small cells stay whole while
    large ones are thinned towards ``even_targets``."""
    fitted = rake(cells, even_targets(cells) if targets is None else targets)
    whole = fitted.agg(F.sum("tokens").alias("whole"))
    # Relative to today's share, so that rates don't depend on the corpus' size.
    rates = materialize(fitted.join(F.broadcast(whole)).withColumn("rate", F.col("weight") / (F.col("tokens") / F.col("whole"))).drop("weight", "whole"))
    if targets is None:
        scale = _scale(rates, keep)
    else:
        scale = min(keep, 1 / (rates.agg(F.max("rate")).first()[0] or 1.0))
    return rates.withColumn("probability", F.least(F.lit(1.0), F.col("rate") * scale)).drop("rate")


def reachable_targets(cells: DataFrame, keep: float = 0.8) -> DataFrame:
    """The default target shares (dimension, value, share): as near to
    ``even_targets`` as a sample of the share ``keep`` can come."""
    rates = materialize(sampling_rates(cells, None, keep).withColumn("taken", F.col("tokens") * F.col("probability")))
    whole = F.broadcast(rates.agg(F.sum("taken").alias("whole")))
    tables = [rates.groupBy(F.col(d).alias("value")).agg(F.sum("taken").alias("taken")).join(whole).select(F.lit(d).alias("dimension"), "value", (F.col("taken") / F.col("whole")).alias("share")) for d in DIMENSIONS]
    return reduce(DataFrame.union, tables)


def mix_to_targets(docs: DataFrame, targets: DataFrame | None = None, keep: float = 0.8, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source, lang) with its sampling
    decision: ``topic``, ``tokens``, ``probability`` and ``kept``.

    ``targets`` has the columns dimension, value and share.  The sample meets
    them, and ``keep`` is the most of the tokens that may stay: fewer do if a
    target asks for more than there is.  Without ``targets``, the expected
    share ``keep`` stays and the shares are those of ``reachable_targets``.  A null source or language is a value of its
    own, ``(none)``.  Texts without tokens have no share and stay.  The
    decision depends on the id and ``seed`` alone, so repeated rows share it
    and a retried task repeats it.  Existing columns of these names are
    replaced; an empty table gives no rows.
    """
    names = {d: f"_mix_{d}" for d in ("source", "lang")}
    sized = docs.drop("topic", "tokens", "probability", "kept").withColumns(
        {name: F.coalesce(F.col(d).cast("string"), F.lit("(none)")) for d, name in names.items()}
        | {"topic": topic_of(F.coalesce("text", F.lit(""))), "tokens": token_count(F.col("text"))}
    )
    cells = materialize(
        sized.where("tokens > 0").groupBy(*[F.col(n).alias(d) for d, n in names.items()], "topic").agg(F.sum("tokens").alias("tokens"))
    )
    rates = sampling_rates(cells, targets, keep)
    rates = materialize(rates.select(*[F.col(d).alias(n) for d, n in names.items()], "topic", "probability"))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return (
        sized.join(rates, [*names.values(), "topic"], "left")
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("probability")).otherwise(1.0))
        .withColumn("kept", draw < F.col("probability"))
        .drop(*names.values())
    )


def sample_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sampled rows of ``docs``, with the columns they had."""
    return mix_to_targets(docs).where("kept").select(*docs.columns)


def mix_to_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sampling decision for all documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix_to_targets(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability", "kept")
