"""URL filter: host and path rules, then a character model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give each character a probability after up to ``ORDER`` characters. A URL's
score is the difference of its log-likelihoods for each character. All of it
is counting and joining of character runs in native expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import fits_broadcast, reliable_checkpoint
from epiclime.llm.common import table

#: Characters of context that a model may look back.
ORDER = 4
#: Weight of the next lower order, in observations.
SMOOTHING = 2.0
#: Share of accepted URLs that the calibrated threshold may reject.
FALSE_ALARMS = 0.02

#: One in so many URLs is kept from training, to set the threshold on.
HELD_OUT = 5

#: (host, path, verdict): a rule fits its host and all subdomains.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://(.*)", 1)
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def match_rules(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none does."""
    by_length = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for h, p, _ in by_length]
    pick = lambda values: F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values)]) if rules else F.lit(None).cast("string")
    return pick([h + p for h, p, _ in by_length]), pick([v for _, _, v in by_length])


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """Every run of 1 to ``ORDER + 1`` characters of ``url``; a run ends at each character.

    Two marks stand for the start, so that its characters have a context too.
    """
    text = F.concat(F.lit("^" * ORDER), F.col("url"))
    at = urls.select(*keep, text.alias("url")).filter(F.length("url") > ORDER)
    at = at.select(*keep, "url", F.explode(F.expr(f"sequence({ORDER + 1}, length(url))")).alias("end"))
    return at.select(*keep, F.explode(F.array(*[F.expr(f"substring(url, end - {k}, {k + 1})") for k in range(ORDER + 1)])).alias("run"))


def learn_url_model(urls: DataFrame) -> DataFrame:
    """Gain of each run: what its last character adds to the log-likelihood difference.

    ``urls`` has ``url`` and ``accepted`` (boolean). The difference at order k is
    the sum of a run's gain and those of its shorter endings, so that a URL's
    log-likelihood difference is a plain sum over all its runs, each character
    counting at the longest run that was seen in training.
    """
    sides = ("yes", "no")
    seen = _runs(urls.select(F.col("url"), F.col("accepted").alias("ok")), "ok").groupBy("run").agg(
        F.count_if("ok").alias("yes"), F.count_if(~F.col("ok")).alias("no")
    )
    seen = reliable_checkpoint(seen)
    lower = None
    parts = []
    for k in range(ORDER + 1):
        level = seen.filter(F.length("run") == k + 1).withColumn("context", F.expr(f"left(run, {k})"))
        totals = level.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        level = level.join(totals, "context")
        if k == 0:  # a character never seen gets one observation of 256
            level = level.select("run", *[((F.col(s) + SMOOTHING / 256) / (F.col(f"all_{s}") + SMOOTHING)).alias(f"p_{s}") for s in sides], F.lit(0.0).alias("before"))
        else:
            shorter = lower.select(F.col("run").alias("ending"), *[F.col(f"p_{s}").alias(f"q_{s}") for s in sides])
            level = level.withColumn("ending", F.expr("substring(run, 2)")).join(shorter, "ending")
            level = level.select(
                "run", *[((F.col(s) + SMOOTHING * F.col(f"q_{s}")) / (F.col(f"all_{s}") + SMOOTHING)).alias(f"p_{s}") for s in sides], (F.ln("q_yes") - F.ln("q_no")).alias("before")
            )
        lower = reliable_checkpoint(level)
        parts.append(lower.select("run", (F.ln("p_yes") - F.ln("p_no") - F.col("before")).alias("gain")))
    return reduce(DataFrame.unionAll, parts)


def score_urls(urls: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """``key`` and ``score``: log-likelihood difference for each character, above 0 for accepted-like URLs.

    URLs that are null or empty have no row.
    """
    model = F.broadcast(model) if fits_broadcast(model) else model
    found = _runs(urls.select(key, "url"), key).join(model, "run", "left")
    return found.groupBy(key).agg((F.sum(F.coalesce("gain", F.lit(0.0))) / (F.count("*") / (ORDER + 1))).alias("score"))


def judge_urls(pages: DataFrame, key: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each row's ``url``.

    The longest fitting rule decides. URLs that rules decide train the models,
    but for one in ``HELD_OUT``. These set the threshold by which the others are
    judged: the score that all but a small share of the accepted ones reach.
    Without accepted and rejected URLs to learn from, or accepted ones held
    out, and for null or empty URLs, the verdict is ``allow``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(key, "url", host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), verdict.alias("by_rule"))
    parts = parts.withColumn("held_out", F.coalesce(F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0, F.lit(False)))
    known = parts.filter(F.col("by_rule").isNotNull() & ~F.col("held_out")).select("url", (F.col("by_rule") == "allow").alias("accepted"))
    scored = reliable_checkpoint(score_urls(parts, key, learn_url_model(known)))
    judged = parts.drop("url").join(scored, key, "left")
    threshold = judged.filter("by_rule = 'allow' AND held_out").agg(F.percentile_approx("score", FALSE_ALARMS)).first()[0]
    both = judged.filter("by_rule = 'block'").limit(1).count() and threshold is not None
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow") if both else F.lit("allow")
    return judged.select(key, "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"), "score")


def url_verdicts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(table(spark, warehouse, "pages").select("page_id", "url"), "page_id", RULES)
