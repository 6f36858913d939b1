"""Quality classification by hierarchical empirical Bayes: document evidence and site posteriors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import checkpointed, columns, map_arrow, texts_of

SYMBOLS = re.compile(r"[^\w\s]+")
WORD = re.compile(r"\w+")


#: Words or characters of usual text that are added to each document before its shares are taken.
USUAL_LENGTH = 200


def form(text: str, words: list[str], symbols: list[str]) -> dict[str, tuple[int, int]]:
    """Runs of symbols and upper-case letters, of all characters; repeated neighbours and different words, of all words."""
    size, count = len(text), len(words)
    return {"symbols": (len(symbols), size), "upper": (sum(map(str.isupper, text)), size),
            "repeats": (sum(map(str.__eq__, words, words[1:])), count), "different": (len(set(words)), count)}


def signs(text: str, usual: dict[str, float]) -> set[str]:
    """What a document says about itself: its words and their stems, its runs of symbols, and how the whole text is made.

    The last are coarse steps of the shares in ``form``, marked by a leading blank. The
    shorter a text, the closer they are to the ``usual`` ones.
    """
    words, symbols = WORD.findall(text.lower()), SYMBOLS.findall(text)
    found = set(words)
    stems = {word[:size] + "-" for word in found for size in (4, 5) if len(word) > size}
    shares = {name: (part + USUAL_LENGTH * usual[name]) / (whole + USUAL_LENGTH)
              for name, (part, whole) in form(text, words, symbols).items()}
    return found.union(stems, symbols, (f" {name} {round(10 * share)}" for name, share in shares.items()))


def usual_form(texts: DataFrame) -> dict[str, float]:
    """The mean shares of the texts that aren't empty; 0 without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                shares = form(text, WORD.findall(text.lower()), SYMBOLS.findall(text))
                yield {name: [part / whole if whole else None] for name, (part, whole) in shares.items()}

    names = list(form("", [], []))
    means = map_arrow(texts.select("text"), columns(**dict.fromkeys(names, "double")), run).agg(*map(F.avg, names)).first()
    return {name: mean or 0.0 for name, mean in zip(names, means)}


def evidence_weights(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     good_col: str = "good", max_labelled: int = 20_000, certainty: float = 4.0,
                     least_odds: float = 3.0) -> tuple[dict[str, float], dict[str, float]]:
    """Log odds (bad against good) of the signs that labelled documents prove, and the usual form of these documents.

    Only strong signs count: at least ``least_odds``, and ``certainty`` standard errors
    away from none. Fitted on at most ``max_labelled`` rows of ``labels``, those with the
    smallest hash of their id; rows without an id or a label don't count. Without labels
    of both kinds there are no signs.
    """
    sample = labels.where(F.col(id_col).isNotNull() & F.col(good_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(good_col).alias("good")).orderBy(F.xxhash64("id"), "good").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, good in zip(batch["text"].to_pylist(), batch["good"].to_pylist()):
                seen[good].update(signs(text, usual))
                seen[good][""] += 1
        names = list(seen[True].keys() | seen[False].keys())
        yield {"sign": names, "good": [seen[True][s] for s in names], "bad": [seen[False][s] for s in names]}

    labelled = texts_of(docs, id_col, text_col).join(F.broadcast(sample), "id")
    usual = usual_form(labelled)
    counts = checkpointed(map_arrow(labelled, columns(sign="string", good="bigint", bad="bigint"), run)
                          .groupBy("sign").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    total = counts.where("sign = ''").first()
    if not total or not total.good or not total.bad:
        return {}, usual
    good, bad = F.col("good") + 0.5, F.col("bad") + 0.5
    odds = F.log(bad / (total.bad + 1)) - F.log(good / (total.good + 1))
    strong = F.abs("odds") > F.greatest(certainty * F.sqrt(1 / good + 1 / bad), F.lit(least_odds))
    rows = counts.where("sign != ''").withColumn("odds", odds).where(strong).select("sign", "odds").collect()
    return {row.sign: row.odds for row in rows}, usual


def _shrunk(sites: DataFrame, parent: Column, rate: str) -> DataFrame:
    """Add the posterior share of bad documents of each site, shrunk towards its parent's.

    How strongly is learnt from the sites: as many documents count for the parent as the
    spread between sites, beyond chance, implies (method of moments for a beta prior).
    """
    sites = sites.withColumn("parent", parent)
    own = F.col("bad") / F.col("n")
    chance = F.col("parent") * (1 - F.col("parent"))
    moments = sites.agg(F.sum(F.col("n") * (own - F.col("parent")) ** 2), F.sum(chance), F.sum(F.col("n") * chance),
                        F.sum("n")).first()
    spread = max(0.0, (moments[0] or 0) - (moments[1] or 0)) / max(1, moments[3] or 0)
    strength = min(1e6, max(1.0, (moments[2] or 0) / max(1, moments[3] or 0) / max(spread, 1e-12) - 1))
    return sites.withColumn(rate, (F.col("bad") + strength * F.col("parent")) / (F.col("n") + strength)).drop("parent")


def classified(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               host_col: str = "source", path_col: str = "lang", good_col: str = "good",
               reject_above: float = 0.95, max_labelled: int = 20_000) -> DataFrame:
    """Every document with the probability that it is fit for training.

    The evidence of a document is the sum of the log odds of its signs. Summed over all
    documents it gives each host, and each path on it, a share of bad ones; sparse hosts
    are shrunk towards the whole corpus and sparse paths towards their host. That
    posterior is the prior of the site's documents.

    Returns the id, ``evidence``, ``site_bad`` (the path's posterior), ``score`` (the
    probability of being good) and ``kept`` (false if the document is bad with more than
    ``reject_above``). A null or empty text has no signs; null hosts and paths are sites
    of their own. Rows that repeat an id are each classified.
    """
    weights, usual = evidence_weights(docs, labels, id_col, text_col, good_col, max_labelled)
    share = labels.agg(F.avg((~F.col(good_col)).cast("double"))).first()[0] or 0.0
    prior = min(max(share, 0.001), 0.999)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"id": batch["id"], "host": batch["host"], "path": batch["path"], "evidence": [
                float(sum(weights[s] for s in weights.keys() & signs(text, usual))) for text in batch["text"].to_pylist()]}

    texts = docs.select(F.col(id_col).alias("id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (host_col, "host"), (path_col, "path"), (text_col, "text"))))
    schema = columns(id=docs.schema[id_col].dataType, host="string", path="string", evidence="double")
    found = checkpointed(map_arrow(texts, schema, run))

    logit = F.log(F.lit(prior / (1 - prior)))
    bad = 1 / (1 + F.exp(-(F.col("evidence") + logit)))
    paths = found.groupBy("host", "path").agg(F.sum(bad).alias("bad"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    whole = hosts.agg(F.sum("bad") / F.sum("n")).first()[0] or prior
    hosts = _shrunk(hosts, F.lit(whole), "host_bad").select("host", "host_bad")
    sites = _shrunk(paths.join(hosts, "host"), F.col("host_bad"), "site_bad").select("host", "path", "site_bad")
    posterior = F.col("evidence") + F.log(F.col("site_bad") / (1 - F.col("site_bad")))
    return found.join(sites, ["host", "path"]).select(
        F.col("id").alias(id_col), "evidence", "site_bad", (1 / (1 + F.exp(posterior))).alias("score"),
        (1 / (1 + F.exp(-posterior)) <= reject_above).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with all their columns."""
    gone = classified(docs, labels, id_col, **options).where(~F.col("kept")).select(F.col(id_col).alias("__gone"))
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
