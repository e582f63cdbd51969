"""Accepting or rejecting URLs by host rules and, where none fits, by how they are written.

URLs that a rule decides train two character models, one of accepted and one of rejected
URLs. Both are variable-order Markov models: the probability of a character is its share
after the longest context, mixed with the share after each shorter one by how often the
context was seen. A URL that no rule decides is rejected when its log-likelihood per
character is higher under the rejecting model by more than a calibrated margin.

Everything is DataFrame expressions. The models are joined by broadcast: they hold at most
|alphabet| ** ORDER strings, whatever the number of URLs, since digits read as one character
and anything outside the alphabet as another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import read_table, stored

# (host, path prefix, verdict) of the rules; a rule holds for the host and its subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Characters of a string whose last one is predicted from the others.
ORDER = 4
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&%"
OTHER, START = "~", "^"
# Weight of the next shorter context, in observations.
BACKOFF = 4.0
# Accepted training URLs that the calibrated margin may reject.
FALSE_REJECTS = 0.01
# Steps per unit of score in which the margin is looked for.
MARGIN_STEPS = 10_000


def url_parts(url: str = "url") -> dict[str, Column]:
    """The host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": F.translate(host, upper, lower), "path": path}


def rule_verdict(rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits host and path, written host + path prefix, and its verdict."""
    longest = sorted(rules, key=lambda r: (len(r[0]), len(r[1])), reverse=True)
    rule = verdict = None
    for host, prefix, decision in longest:
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(prefix)
        rule = F.when(fits, host + prefix) if rule is None else rule.when(fits, host + prefix)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _spelling() -> Column:
    """Host and path in the models' alphabet, led by start marks."""
    text = F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]+", "0")
    return F.concat(F.lit(START * (ORDER - 1)), F.regexp_replace(text, f"[^{ALPHABET}]", OTHER))


def _grams(spelled: Column) -> Column:
    """Every character with the ORDER - 1 before it."""
    return F.when(F.length(spelled) >= ORDER, F.transform(
        F.sequence(F.lit(1), F.length(spelled) - ORDER + 1), lambda i: F.substr(spelled, i, F.lit(ORDER)))
    ).otherwise(F.array().cast("array<string>"))


def fit(urls: DataFrame, count: str | None = None) -> DataFrame:
    """gram, gain: for every string of ORDER characters seen in ``urls`` (spelling, blocked),
    how much likelier (in log) its last character is among rejected than accepted URLs.
    A row stands for as many URLs as its column ``count`` says, or for one."""
    number = F.col(count).cast("double") if count else F.lit(1.0)
    grams = stored(urls.select("blocked", number.alias("number"), F.explode(_grams(F.col("spelling"))).alias("gram"))
                   .groupBy("gram").agg(F.sum(F.when(F.col("blocked"), F.col("number")).otherwise(0.0)).alias("n1"),
                                        F.sum(F.when(F.col("blocked"), 0.0).otherwise(F.col("number"))).alias("n0")), "url-grams")
    scored = grams.select("gram", *[F.lit(1.0 / (len(ALPHABET) + 2)).alias(f"p{k}") for k in (0, 1)])
    for size in range(1, ORDER + 1):
        ending = F.substr("gram", F.lit(ORDER - size + 1), F.lit(size))
        context = F.substr("ending", F.lit(1), F.lit(size - 1))
        seen = grams.groupBy(ending.alias("ending")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        after = seen.groupBy(context.alias("context")).agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
        scored = (scored.withColumn("ending", ending).join(F.broadcast(seen), "ending")
                  .withColumn("context", context).join(F.broadcast(after), "context")
                  .select("gram", *[((F.col(f"n{k}") + BACKOFF * F.col(f"p{k}")) / (F.col(f"all{k}") + BACKOFF)).alias(f"p{k}")
                                    for k in (0, 1)]))
    return stored(scored.select("gram", F.log(F.col("p1") / F.col("p0")).alias("gain")), "url-model")


def score(urls: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """key, score: the mean gain over each spelling's characters; unseen strings gain 0."""
    return (urls.select(key, F.explode_outer(_grams(F.col("spelling"))).alias("gram"))
            .join(F.broadcast(model), "gram", "left")
            .groupBy(key).agg(F.avg(F.coalesce("gain", F.lit(0.0))).alias("score")))


def margin(scores: DataFrame, false_rejects: float) -> float:
    """The least score, rounded up to a step, that at most this share of all URLs in ``scores``
    (score, urls) exceeds; infinite without any."""
    steps = (scores.groupBy(F.ceil(F.col("score") * MARGIN_STEPS).alias("step")).agg(F.sum("urls").alias("urls"))
             .orderBy(F.desc("step")).collect())
    above, allowed = 0, false_rejects * sum(row["urls"] for row in steps)
    for row in steps:
        above += row["urls"]
        if above > allowed:
            return row["step"] / MARGIN_STEPS
    return float("inf")


def filter_urls(pages: DataFrame, rules=RULES, false_rejects: float = FALSE_REJECTS) -> DataFrame:
    """page_id, host, path, rule, score and verdict of every row of ``pages`` (page_id, url).

    Every distinct (host, path) pair that a rule decides counts once in the models and the
    margin. URLs of one spelling are scored together, so repeated URLs agree. A null URL, or one
    without ``://``, has empty parts and is allowed like any URL that nothing speaks
    against. Where the rules do not decide both ways, all undecided URLs are allowed.
    """
    rule, verdict = rule_verdict(rules)
    parts = (pages.select("page_id", "url").withColumns(url_parts())
             .withColumns({"rule": rule, "ruled": verdict, "spelling": _spelling()}))
    spellings = stored(parts.select("host", "path", "spelling", "ruled").distinct()
                       .groupBy("spelling", "ruled").agg(F.count("*").alias("urls"))
                       .withColumn("fold", F.pmod(F.xxhash64("spelling"), F.lit(4))), "url-spellings")
    ruled = spellings.filter(F.col("ruled").isNotNull()).withColumn("blocked", F.col("ruled") == "block")
    model = fit(ruled.filter("fold > 0"), "urls")
    # A fold apart from the training URLs calibrates the margin.
    accepted = ruled.filter("fold = 0 AND NOT blocked")
    both = ruled.agg(F.max("blocked")).first()[0]
    limit = max(margin(score(accepted, model, "spelling").join(accepted, "spelling"), false_rejects), 0.0) if both else float("inf")
    scores = score(spellings.filter("ruled IS NULL"), model, "spelling")
    return (parts.join(scores, "spelling", "left")
            .select("page_id", "host", "path", "rule", F.when(F.col("ruled").isNull(), F.col("score")).alias("score"),
                    F.coalesce("ruled", F.when((F.col("score") > limit) & (F.col("host") != ""), "block").otherwise("allow"))
                    .alias("verdict")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
