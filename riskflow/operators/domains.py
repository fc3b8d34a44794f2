"""Misspelt e-mail domains and the common domains they stand for.

Two texts are at most k edits apart only if deleting at most k characters from
each can make them equal. So domains meet on their shortened variants, and only
those that share one are compared, never all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.profiling import clean_domain
from riskflow.session import materialize

MAX_EDITS = 2


def domain_uses(txns: DataFrame, columns: tuple[str, ...] = ("P_emaildomain", "R_emaildomain")) -> DataFrame:
    """(domain, uses): how often each cleaned domain occurs in the columns together."""
    each = txns.select(F.explode(F.array(*[clean_domain(c) for c in columns])).alias("domain"))
    return each.where("domain IS NOT NULL").groupBy("domain").agg(F.count(F.lit(1)).alias("uses"))


def shortened(text: Column, times: int) -> Column:
    """All distinct texts that deleting at most ``times`` characters gives, the text itself included."""
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                           lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = F.array(text)
    for _ in range(times):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def nearest_common(uses: DataFrame, ratio: int = 10) -> DataFrame:
    """(domain, target) for each domain with another one within two edits that has ``ratio`` times its uses.

    Of several, the one with the fewest edits counts, then the one with the most
    uses, then the first in code point order.
    """
    variants = uses.select("domain", "uses", F.explode(shortened(F.col("domain"), MAX_EDITS)).alias("variant"))
    common = variants.where(F.col("uses") >= ratio).select(F.col("domain").alias("target"), F.col("uses").alias("target_uses"), "variant")
    pairs = variants.join(common, "variant").where(F.col("target_uses") >= ratio * F.col("uses")).select(
        "domain", "target", "target_uses").distinct()
    near = pairs.withColumn("edits", F.levenshtein("domain", "target")).where(F.col("edits") <= MAX_EDITS)
    return near.groupBy("domain").agg(F.min_by("target", F.struct("edits", -F.col("target_uses"), "target")).alias("target"))


def domain_corrections(txns: DataFrame, ratio: int = 10) -> DataFrame:
    """Per distinct domain: uses and corrected_domain, the end of its chain of corrections (itself if it needs none)."""
    uses = materialize(domain_uses(txns))
    steps = materialize(nearest_common(uses, ratio))
    # Uses grow tenfold with each correction, so chains are short; following them twice as far each time ends them.
    most = uses.agg(F.max("uses")).first()[0] or 1
    longest = int(math.log(most, ratio)) + 1
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        further = steps.select(F.col("domain").alias("target"), F.col("target").alias("end"))
        steps = materialize(steps.join(further, "target", "left").select("domain", F.coalesce("end", "target").alias("target")))
    return uses.join(steps, "domain", "left").select("domain", "uses", F.coalesce("target", "domain").alias("corrected_domain"))
