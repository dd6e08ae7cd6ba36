"""Sampling documents so that their tokens meet target shares.

Iterative proportional fitting rakes token weights to several marginals at once:
in turn, each marginal's groups are scaled to their target share, until all
shares hold together. A document is then sampled with a probability
proportional to its cell's weight; the cell that needs most is kept whole.

Only totals per combination of named groups are raked. Their number is bounded, not
growing with the data: values without a target of their own share the rest. Sources
get tempered targets unless others are given, so that no single one dominates.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcredit.llm.frames import stored

REST = "(rest)"
TOLERANCE = 1e-4
ROUNDS = 50

# Patterns that give a text its topic; the first that is found counts.
TOPICS = {
    "legal": r"(?i)\blicen[sc]ed?\b|copyright",
    "contact": r"[\w.]+@[\w-]+\.\w+|\+\d{2,}[ -]\d",
}

# Shares of tokens; what is left over goes to all other values together.
TARGETS = {
    "lang": {"en": 0.54, "de": 0.17, "fr": 0.17, "es": 0.11},
    "topic": {"legal": 0.03, "contact": 0.02},
}


# Sources with a target of their own: those with the most tokens.
SOURCES = 200
# Their shares are in proportion to this power of their tokens.
POWER = 0.5


def tempered(totals: DataFrame, power: float = POWER, most: int = SOURCES) -> dict[str, float]:
    """Target shares of the ``most`` largest sources, given (source, tokens). The rest
    counts as one more source."""
    named = totals.where("source is not null and tokens > 0")
    largest = {r["source"]: r["tokens"] for r in named.orderBy(F.desc("tokens"), "source").limit(most).collect()}
    rest = (totals.agg(F.sum("tokens")).first()[0] or 0) - sum(largest.values())
    total = sum(n ** power for n in [rest, *largest.values()]) or 1.0
    return {name: n ** power / total for name, n in largest.items()}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    found = F.lit(None).cast("string")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), F.lit(name)).otherwise(found)
    return found


def _of(values: dict[str, float], group: Column) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in values.items()))[group]


def _rest_filled(targets: dict[str, float], present: set[str]) -> dict[str, float]:
    """Shares of the groups that have tokens, adding up to one."""
    shares = {**targets, REST: max(0.0, 1 - sum(targets.values()))}
    shares = {k: v for k, v in shares.items() if k in present}
    total = sum(shares.values())
    return {k: v / total if total else 1 / len(shares) for k, v in shares.items()}


def rake(cells: DataFrame, targets: dict[str, dict[str, float]]) -> dict[str, dict[str, float]]:
    """Factor of each group of each marginal; a cell's weight is the product of
    its groups' factors. ``cells`` has a column per marginal and ``tokens``."""
    factors: dict[str, dict[str, float]] = {}
    wanted: dict[str, dict[str, float]] = {}
    for _ in range(ROUNDS):
        worst = 0.0
        for name, shares in targets.items():
            sums = {r[0]: r[1] for r in cells.groupBy(name).agg(F.sum(_product(F.col("tokens").cast("double"), factors))).collect() if r[1]}
            if not sums:
                return {name: {REST: 1.0} for name in targets}
            total = sum(sums.values())
            wanted.setdefault(name, _rest_filled(shares, set(sums)))
            change = {g: wanted[name][g] * total / s for g, s in sums.items()}
            worst = max(worst, *(abs(c - 1) for c in change.values()))
            held = factors.get(name, {})
            factors[name] = {g: held.get(g, 1.0) * c for g, c in change.items()}
        if worst < TOLERANCE:
            break
    return factors


def _product(start: Column, factors: dict[str, dict[str, float]]) -> Column:
    for name, own in factors.items():
        start = start * _of(own, F.col(name))
    return start


def mix_sources(docs: DataFrame, folder: str, targets: dict[str, dict[str, float]] = TARGETS, seed: int = 1, carried: tuple[str, ...] = ()) -> DataFrame:
    """Sampling decision for each document (doc_id, text, source, lang).

    Returns doc_id, source, lang, topic (the groups it counts for), n_tokens
    (its words), probability and kept. Among kept documents the expected token
    shares meet all targets as far as the corpus has such documents together.
    Sources get tempered shares if ``targets`` has none for them. Values without a
    target, null among them, form one group that gets the rest of the share; where
    nothing is left, none of its documents are kept. The same doc_id and text give the same decision in every run; a
    text without words weighs nothing and follows its cell, or is kept where its
    cell has no tokens. Columns named in ``carried`` are returned too, all others are
    ignored; an empty table gives an empty result.
    """
    groups = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rows = stored(docs.select("doc_id", *carried, *(c.alias(name) for name, c in groups.items()), n_tokens.alias("n_tokens"), draw.alias("draw")), folder, "rows")
    if "source" not in targets:
        targets = {"source": tempered(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))), **targets}
    rows = rows.withColumns({name: F.when(F.col(name).isin(*targets[name]), F.col(name)).otherwise(F.lit(REST)) for name in groups})
    cells = stored(rows.groupBy(*groups).agg(F.sum("n_tokens").alias("tokens")).coalesce(1), folder, "cells")
    factors = rake(cells, {name: targets[name] for name in groups})
    weight = _product(F.lit(1.0), factors)
    most = cells.where("tokens > 0").agg(F.max(weight)).first()[0] or 1.0
    # Groups without tokens have no factor.
    probability = F.coalesce(weight / most, F.lit(1.0))
    return rows.withColumn("probability", probability).withColumn("kept", F.col("draw") < F.col("probability")).drop("draw")
