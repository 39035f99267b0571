"""Filtering URLs: a list of host and path rules first, association rules mined from its verdicts for the rest.

URLs that a listed rule decides serve as labelled examples. FP-growth finds the
combinations of host labels and path segments that go along with a verdict, and rules
with enough support and confidence judge the URLs that the list leaves open. Each mined
rule is filed under its rarest token, so a URL is compared only with rules that share one.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICT = "verdict="  # marks the label among a URL's tokens; no token has a "=" after a lower-case word alone


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased. Empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment. Empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``verdict``; null if none does.

    A rule like ``example.com/en/`` fits that host and its subdomains, on paths that begin with its own.
    """
    fits = []
    for verdict, rule in rules:
        own_host, slash, own_path = rule.partition("/")
        fit = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments, marked for what they are."""
    return F.array_distinct(F.concat(
        F.transform(F.filter(F.split(host, r"\."), lambda t: t != ""), lambda t: F.concat(F.lit("host:"), t)),
        F.transform(F.filter(F.split(path, "/"), lambda t: t != ""), lambda t: F.concat(F.lit("path:"), t))))


def mine(labelled: DataFrame, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Association rules from token combinations to verdicts.

    ``labelled`` has ``tokens`` and ``verdict``. Returns ``needs`` (the tokens), ``verdict``,
    ``confidence``, ``support`` and ``key``, the rarest of the tokens. Tokens below the least
    support take no part, so long URLs cost no more combinations than their common tokens make.
    A rule is dropped if a part of its tokens alone predicts the verdict as surely.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    examples = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(examples)
    found = (model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
             .select(F.array_sort("antecedent").alias("needs"),
                     F.substring(F.col("consequent")[0], len(VERDICT) + 1, 1000).alias("verdict"),
                     "confidence", "support").checkpoint())
    single = (examples.select(F.explode("items").alias("key")).groupBy("key").agg(F.count("*").alias("n")))
    keyed = (found.withColumn("key", F.explode("needs")).join(single, "key")
             .groupBy("needs", "verdict", "confidence", "support").agg(F.min_by("key", F.struct("n", "key")).alias("key")))
    shorter = (found.select(F.explode("needs").alias("part"), F.col("needs").alias("few"), F.col("verdict").alias("same"),
                            F.col("confidence").alias("sure")))
    covered = (F.array_contains("needs", F.col("part")) & (F.col("same") == F.col("verdict"))
               & (F.size("few") < F.size("needs")) & (F.size(F.array_except("few", "needs")) == 0)
               & (F.col("sure") >= F.col("confidence")))
    parts = keyed.withColumn("own", F.explode("needs"))
    redundant = parts.join(shorter, (F.col("own") == F.col("part")) & covered, "left_semi").select("needs", "verdict")
    return keyed.join(redundant.distinct(), ["needs", "verdict"], "left_anti").checkpoint()


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id", url_column: str = "url",
          support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """A verdict for every URL: that of the longest listed rule, or of the surest mined rule, or ``allow``.

    ``rules`` are pairs of a verdict and a rule. Returns one row per input row: the id,
    ``host``, ``path``, ``rule`` (null if no listed one fits), ``verdict``, and for mined
    rules ``learned_from`` (the tokens) and ``confidence``. A URL that is null or has no
    ``://`` has an empty host and path and is allowed. Of equally sure rules, the one with more
    support decides, then the one with more tokens, then ``block`` before ``allow``.
    """
    url = F.col(url_column)
    parsed = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    parsed = parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    addresses = parsed.select("host", "path", "listed", tokens(F.col("host"), F.col("path")).alias("tokens"))
    labelled = addresses.where(F.col("listed").isNotNull()).select("tokens", F.col("listed.verdict").alias("verdict"))
    result = parsed
    if labelled.isEmpty():
        result = parsed.withColumn("best", F.lit(None).cast("struct<confidence:double,needs:array<string>,verdict:string>"))
    else:
        mined = mine(labelled, support, confidence)
        open_ones = addresses.where(F.col("listed").isNull()).select("host", "path", "tokens").distinct()
        surest = F.struct("confidence", "support", F.size("needs").alias("n"), "verdict", "needs")
        hits = (open_ones.withColumn("key", F.explode("tokens")).join(mined, "key")
                .where(F.size(F.array_except("needs", "tokens")) == 0)
                .groupBy("host", "path").agg(F.max(surest).alias("best")))
        result = parsed.join(hits, ["host", "path"], "left")
    decided = F.col("listed").isNotNull()
    return result.select(
        F.col("id").alias(id_column), "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "best.verdict", F.lit("allow")).alias("verdict"),
        F.when(~decided, F.col("best.needs")).alias("learned_from"),
        F.when(~decided, F.col("best.confidence")).alias("confidence"))
