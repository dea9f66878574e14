"""URL filter: host and path rules, then a character language-model ratio.

Two smoothed variable-order Markov models over characters are trained, one on
accepted and one on rejected URLs.  A URL is blocked when the difference of its
log-likelihoods, divided by its length, falls below a threshold calibrated on
the training URLs.  Accepted and rejected examples come from the URLs
themselves, with query and fragment: those with a word of ``JUNK_WORDS`` as a
whole token are rejected ones, all others accepted; the models then also catch
spellings that the list lacks.  The rules see host and path only.

Characters are reduced to ``SYMBOLS`` (lower-case letters, one sign for digits,
separators), so the table of four-character runs has at most 33^4 rows and can
always be broadcast.  Only built-in functions are used.  Defined results: a null
URL, or one without ``://``, has an empty host and path and is allowed, having
nothing to judge; without rejected examples everything is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.session import materialize

# (host, path, verdict): a rule holds for the host and its subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
JUNK_WORDS = ("ads", "adserver", "adult", "bet", "bets", "casino", "clickbait", "doubleclick", "escort", "jackpot",
              "loans", "lottery", "payday", "pills", "poker", "popup", "porn", "sex", "slots", "spam", "torrent", "track",
              "tracker", "tracking", "viagra", "warez", "xxx")
ORDER = 4
# Strength with which a longer context leans on the next shorter one.
SMOOTHING = 5.0
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_~^"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def shape_of(url: Column) -> Column:
    """All after ``://`` in ``SYMBOLS``, with query and fragment; runs of digits keep their length."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)", 1)
    text = F.translate(rest, _UPPER + "123456789", _LOWER + "0" * 9)
    return F.regexp_replace(text, r"[^a-z0./_-]", "~")


def score_urls(shapes: DataFrame, junk: tuple = JUNK_WORDS) -> DataFrame:
    """(shape, urls, rejected, ratio) per distinct ``shape``.

    ``ratio`` is the log-likelihood difference per character.
    """
    token = r"(^|[^a-z0])(" + "|".join(junk) + r")($|[^a-z0])"
    distinct = materialize(shapes.where("shape <> ''").groupBy("shape").agg(F.count("*").alias("urls"))
                           .withColumn("rejected", F.col("shape").rlike(token)), "url-shapes")
    padded = F.concat(F.lit("^" * (ORDER - 1)), "shape")
    runs = F.transform(F.sequence(F.lit(1), F.length("shape")), lambda i: F.substring(padded, i, F.lit(ORDER)))
    exploded = distinct.select("shape", "urls", "rejected", F.explode(runs).alias("run"))
    # an example counts by how often its shape occurs, damped so that one site cannot fill a model
    weight = F.log1p("urls")
    counts = exploded.groupBy("run").agg(
        F.sum(F.when(F.col("rejected"), 0.0).otherwise(weight)).alias("accepted"),
        F.sum(F.when(F.col("rejected"), weight).otherwise(0.0)).alias("rejected"))
    ratio = F.log(_probability("accepted")) - F.log(_probability("rejected"))
    model = materialize(counts.select("run", ratio.alias("ratio")), "url-model")
    scored = exploded.join(F.broadcast(model), "run").groupBy("shape").agg(F.avg("ratio").alias("ratio"),
                                                                           F.first("rejected").alias("rejected"))
    return materialize(scored, "url-scores")


def threshold(scores: DataFrame) -> float:
    """Half way between the median ratios of the accepted and the rejected URLs."""
    accepted, rejected = scores.agg(F.percentile_approx(F.when(~F.col("rejected"), F.col("ratio")), 0.5),
                                    F.percentile_approx(F.when(F.col("rejected"), F.col("ratio")), 0.5)).first()
    if accepted is None or rejected is None:
        return float("-inf")
    return (accepted + rejected) / 2


def filter_urls(pages: DataFrame, url: str = "url", rules: tuple = RULES, junk: tuple = JUNK_WORDS) -> DataFrame:
    """``pages`` with host, path, rule, verdict and the model's ``ratio``."""
    host, path = host_of(F.col(url)), path_of(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict", "ratio", "_shape")
    placed = pages.withColumns({"host": host, "path": path, "_shape": shape_of(F.col(url))})
    scores = score_urls(placed.select(F.col("_shape").alias("shape")), junk)
    limit = threshold(scores)
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("ratio") < limit, "block").otherwise("allow")
    joined = placed.join(scores.select(F.col("shape").alias("_shape"), "ratio"), "_shape", "left").drop("_shape")
    return joined.withColumns({"rule": rule, "verdict": F.coalesce(ruled, judged)})


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    found = filter_urls(tables.read(spark, root, "pages").select("page_id", "url"))
    return found.select("page_id", "host", "path", "rule", "verdict", "ratio")


def _probability(count: str) -> Column:
    """Chance of a run's last character after the ones before it.

    Each order mixes its own frequency with that of the next shorter context,
    down to a uniform guess.  The windows see the table of runs, whose size is
    bounded by the alphabet.
    """
    chance = F.lit(1.0 / len(SYMBOLS))
    for size in range(1, ORDER + 1):
        tail = F.substring("run", ORDER - size + 1, size)
        context = F.substring("run", ORDER - size + 1, size - 1)
        seen = F.sum(count).over(Window.partitionBy(tail))
        total = F.sum(count).over(Window.partitionBy(context))
        chance = (seen + SMOOTHING * chance) / (total + SMOOTHING)
    return chance
