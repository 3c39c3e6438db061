"""URL verdicts: listed rules first, and gradient-boosted trees for all other URLs.

The trees read lexical features only: lengths, depth, digits, entropy, query
parameters, and how often URLs with the same host suffix were blocked in training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelab.session import materialize

#: Labelled URLs that the trees are fitted on, about; chosen by hash if there are more.
TRAINING_URLS = 20_000
TREES, DEPTH = 20, 4

FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_labels": "size(split(host, '[.]'))",
    "hyphens": "length(host) - length(replace(host, '-', ''))",
    "path_length": "length(path)",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "parameters": "size(regexp_extract_all(url, '[?&][^=&#]+=', 0))",
    "digit_share": "length(regexp_replace(url, '[^0-9]+', '')) / greatest(length(url), 1)",
    "secure": "cast(url LIKE 'https:%' AS double)",
    "entropy": """transform(array(split(host, '')), c -> aggregate(array_distinct(c), 0D, (total, x) -> total
        - (length(host) - length(replace(host, x, ''))) / greatest(length(host), 1)
        * log2((length(host) - length(replace(host, x, ''))) / greatest(length(host), 1))))[0]""",
}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return urls.withColumn("host", F.coalesce(lower_ascii(F.regexp_extract("url", found, 1)), F.lit(""))).withColumn(
        "path", F.coalesce(F.regexp_extract("url", found, 2), F.lit(""))
    )


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule such as ``example.com/en/`` fits the host, its subdomains and every
    path that starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.when(on_host & F.startswith("path", F.lit(f"/{path}")), F.lit(rule)).otherwise(found)
    return found


def _featured(urls: DataFrame) -> DataFrame:
    """One double per feature; what a URL lacks counts as 0."""
    rows = urls.withColumn("url", F.coalesce("url", F.lit("")))
    return rows.withColumns({name: F.expr(f"coalesce(double({sql}), 0D)") for name, sql in FEATURES.items()})


def _with_suffix_share(urls: DataFrame, shares: DataFrame, usual: float) -> DataFrame:
    joined = urls.withColumn("suffix", F.substring_index("host", ".", -1)).join(shares, "suffix", "left")
    joined = joined.fillna(usual, ["suffix_blocked"])
    return VectorAssembler(inputCols=[*FEATURES, "suffix_blocked"], outputCol="features").transform(joined)


def url_verdicts(urls: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """Allow or block every URL.

    Takes ``page_id`` and ``url``; ``rules`` maps host and path to ``allow`` or
    ``block``; ``labelled`` has ``url`` and ``verdict`` to train on. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` and ``block_score`` (the trees' probability of a block). Null and
    malformed URLs have empty parts and are judged by the trees like all others.
    With only one verdict among the labelled URLs, the trees' part is that
    verdict; with none it is ``allow``. Repeated rows are judged alike, and an
    empty table gives an empty result.
    """
    judged = with_parts(urls.select(F.col("page_id").cast("long"), "url")).withColumn("rule", matching_rule(rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)

    labelled = with_parts(labelled.select("url", "verdict").where("url IS NOT NULL AND verdict IN ('allow', 'block')"))
    labelled = materialize(labelled.groupBy("url", "host", "path", "verdict").agg(F.count("*").alias("times")), "labelled-urls")
    counts = {r.verdict: r.times for r in labelled.groupBy("verdict").agg(F.sum("times").alias("times")).collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        usual = next(iter(counts), "allow")
        scored = judged.withColumn("block_score", F.lit(float(usual == "block")))
    else:
        share = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) * F.lit(labelled.count()) < F.lit(TRAINING_URLS * (1 << 20))
        blocked = (F.col("verdict") == "block").cast("double")
        # Both verdicts weigh the same in training, however often they are labelled.
        weight = F.col("times") * F.when(F.col("label") == 1, total / 2 / counts["block"]).otherwise(total / 2 / counts["allow"])
        weighted = labelled.withColumn("label", blocked).withColumn("weight", weight)
        sample, usual = materialize(_featured(weighted.where(share)), "training-urls"), 0.5
        # Shares per suffix cover all labelled URLs; only the trees are fitted on a sample.
        shares = weighted.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            ((F.sum(F.col("label") * F.col("weight")) + 10 * usual) / (F.sum("weight") + 10)).alias("suffix_blocked")
        )
        shares = materialize(shares, "suffix-shares")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="weight", seed=1).fit(_with_suffix_share(sample, shares, usual))
        scored = trees.transform(_with_suffix_share(_featured(judged), shares, usual))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce(by_rule, F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
