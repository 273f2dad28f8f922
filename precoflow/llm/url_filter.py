"""Allowing or blocking pages by their address.

Listed rules decide the addresses they fit. For all others, gradient-boosted
trees judge lexical features of the address; they learn from the addresses that
the rules label.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precoflow.operators.joins import join_small
from precoflow.session import checkpointed

# At most about this many labelled addresses train the trees, drawn by a hash of the address.
TRAINING_ROWS = 50_000
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_allowed", "suffix_seen"]
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty when it is
    null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, _ADDRESS, 2)


def matching_rule(rules: Sequence[str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else null. A rule fits
    its host and every subdomain where the path starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls(url, host, path, ...)`` with the features read off the address, and
    ``suffix``, the last two labels of the host."""
    url, length = F.col("url"), F.char_length("url")
    count = lambda pattern: F.regexp_count(url, F.lit(pattern))
    share = lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / length
    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.select(
        "*", length.cast("double").alias("length"), F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (count("[0-9]") / F.greatest(length, F.lit(1))).alias("digit_ratio"), entropy.alias("entropy"),
        count("[?&][^=&#]+=").cast("double").alias("parameters"), F.substring_index("host", ".", -2).alias("suffix"),
    )


def _with_suffix_statistics(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds how many labelled addresses share the host's suffix and which part
    of them is allowed, drawn toward the overall part where they are few."""
    overall = labelled.agg(F.avg("label")).first()[0]
    overall = 0.5 if overall is None else overall
    known = labelled.groupBy("suffix").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_allowed"))
    joined = join_small(urls, known, ["suffix"], "left")
    n = F.coalesce("_n", F.lit(0))
    allowed = (F.coalesce("_allowed", F.lit(0.0)) + 10 * overall) / (n + 10)
    return joined.withColumn("suffix_allowed", allowed).withColumn("suffix_seen", F.log1p(n)).drop("_n", "_allowed")


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], training_rows: int = TRAINING_ROWS,
    url: str = "url", id_col: str = "page_id",
) -> DataFrame:
    """For every row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null
    where none fits), ``verdict`` (allow or block) and ``score``, the trees'
    probability of allow (null where a rule decides).

    A null address is judged as an empty one. Where the rules label no
    address, or all of them alike, there is nothing to learn: the others
    get that one label, or allow if there is none."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = rows.select("*", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule([*allow, *block], F.col("host"), F.col("path")))
    rows = rows.withColumn("label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(allow)).cast("double")))
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    listed = rows.where("label IS NOT NULL")
    counts = {r["label"]: r["count"] for r in listed.groupBy("label").count().collect()}
    if len(counts) < 2:
        score = F.lit(next(iter(counts), 1.0))
        judged = rows.withColumn("score", F.when(F.col("label").isNull(), score))
    else:
        # Half of the training rows from each label at most; each stands for all those it was drawn from.
        part = {label: max(1, -(-2 * n // training_rows)) for label, n in counts.items()}
        weight = F.when(F.col("label") == 1, part[1.0]).otherwise(part[0.0])
        drawn = listed.withColumn("weight", weight.cast("double")).where(F.pmod(F.xxhash64("row"), weight) == 0)
        sample = checkpointed(lexical_features(drawn))
        labelled = listed.withColumn("suffix", F.substring_index("host", ".", -2))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1, weightCol="weight").fit(
            vectors.transform(_with_suffix_statistics(sample, labelled)).select("features", "label", "weight")
        )
        others = _with_suffix_statistics(lexical_features(rows.where("label IS NULL")), labelled)
        scored = trees.transform(vectors.transform(others)).withColumn("score", vector_to_array("probability")[1])
        columns = ["page_id", "host", "path", "rule", "label", "score"]
        judged = scored.select(columns).unionByName(listed.withColumn("score", F.lit(None).cast("double")).select(columns))
    allowed = F.coalesce("label", "score") >= 0.5
    return judged.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
