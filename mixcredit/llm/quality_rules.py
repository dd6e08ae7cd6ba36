"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one integer whose bit ``i`` is set if rule ``i`` fails. A policy is a
named, versioned set of rules, applied by masking that integer, so changing a
policy or asking what each rule costs never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"

# Rules in bit order; a document fails where the condition holds.
RULES = {
    "too_few_words": "n_words < 50",
    "mostly_repeated": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "n_symbols > 0.5 * n_words",
    "long_or_short_words": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)",
    "many_repeated_lines": "n_dup_lines > 0.6 * n_lines",
}
# A version is never changed; a new one is added instead.
POLICIES = {
    "base-1": ["too_few_words", "mostly_repeated"],
    "standard-1": ["too_few_words", "mostly_repeated", "many_symbols", "long_or_short_words", "many_repeated_lines"],
}
# Window places take the low bits beside a hash; no text has more words.
PLACE_BITS = 30


def _with_repeated_words(split: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more.

    Windows are sorted by a hash with their place in the low bits; only those
    whose hash repeats are then compared by their words. Places that repeat are
    taken in order, and each adds the words that the one before does not cover.
    Every array is a column of its own, as a function of array elements would
    build it anew for each element.
    """
    place = (1 << PLACE_BITS) - 1
    key = lambda x: F.shiftright(x, PLACE_BITS)
    hashed = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.shiftleft(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), PLACE_BITS).bitwiseOR(i.cast("long")))
    beside = lambda name, i: (F.get(name, i + 1), F.get(name, F.greatest(i - 1, F.lit(0))))
    either = lambda same, x, i, after, before: F.coalesce(same(x, after), F.lit(False)) | ((i > 0) & same(x, before))
    out = split.withColumn("packed", F.sort_array(hashed))
    out = out.withColumn("maybe", F.filter("packed", lambda x, i: either(lambda a, b: key(a) == key(b), x, i, *beside("packed", i))))
    at = lambda x: x.bitwiseAND(F.lit(place))
    out = out.withColumn("windows", F.sort_array(F.transform("maybe", lambda x: F.struct(F.slice("words", at(x).cast("int") + 1, 3).alias("w"), at(x).alias("at")))))
    out = out.withColumn("places", F.sort_array(F.transform(F.filter("windows", lambda x, i: either(lambda a, b: a["w"] == b["w"], x, i, *beside("windows", i))), lambda x: x["at"])))
    new = F.transform("places", lambda x, i: F.when(i == 0, F.lit(3).cast("long")).otherwise(F.least(F.lit(3).cast("long"), x - F.get("places", F.greatest(i - 1, F.lit(0))))))
    return out.withColumn("n_repeat_words", F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each document (doc_id, text); a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, WHITE[1:], " " * (len(WHITE) - 1))
    split = docs.select("doc_id", F.array_remove(F.split(plain, " "), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE, "")) > 0).alias("lines"),
                        F.length(F.translate(text, WHITE, "")).alias("word_chars"),
                        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"))
    longs = {"n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"), "n_lines": F.size("lines"),
             "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": F.col("n_repeat_words")}
    return _with_repeated_words(split).select("doc_id", *(c.cast("long").alias(name) for name, c in longs.items()))


def ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Measurements and ``failed``, the bits of the rules each document fails.

    Every row of ``docs`` has a row here, repeated rows and null ids too; other
    columns are ignored, and an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed)


def policy_mask(policy: str, rules: dict[str, str] = RULES, policies: dict[str, list[str]] = POLICIES) -> int:
    return sum(1 << list(rules).index(name) for name in policies[policy])


def passes(policy: str, rules: dict[str, str] = RULES, policies: dict[str, list[str]] = POLICIES) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules, policies))) == 0


def ablations(found: DataFrame, policy: str, rules: dict[str, str] = RULES, policies: dict[str, list[str]] = POLICIES) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many fail
    nothing else and would come back without it. One grouped count of bit
    patterns serves all rules."""
    counts = found.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules, policies))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(rules).index(r)).cast("long").alias("bit")) for r in policies[policy])))
    rows = counts.select("bits", "n", named.alias("r")).select("bits", "n", "r.*")
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    return rows.groupBy("rule").agg(total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("fails"), total(F.col("bits") == F.col("bit")).alias("fails_alone"))
