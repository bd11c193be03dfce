"""Repeats documents so that a corpus reaches wanted shares of its domains.

Documents need not belong to one domain. A naive Bayes classifier learns the
domains from labelled rows and gives each document a share in each of them.
Then every document gets a rate, the number of times it is wanted. The rates
are the least-squares solution, nonnegative or at least 1 if all texts are to
stay, that brings each domain's expected number of words to its target, found
by projected gradient steps: a step sums the domains' words over all documents,
and moves each rate by what the document's own domains lack. Only those few
sums reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.sampling import training_ids
from logtide.llm.words import words
from logtide.session import cut_lineage

#: Labelled rows that the classifier learns from at most.
MAX_TRAINING_ROWS = 20_000
#: Words are known by one of so many hashes, so every word counts and the model has a fixed size.
BUCKETS = 1 << 15


def _add(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).alias("bucket")


def learn_domains(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """Log probabilities ``lp0``, ``lp1``... of each bucket of words in each domain.

    ``labels`` has ``doc_id`` and ``domain``; null and other domains are skipped.
    """
    chosen = training_ids(labels.where(F.col("domain").isin(domains)), "domain", MAX_TRAINING_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = sample.select("label", F.explode(words(F.col("text"))).alias("word")).groupBy(_bucket(F.col("word")))
    counts = counts.agg(*(F.count_if(F.col("label") == d).alias(f"n{k}") for k, d in enumerate(domains)))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"))
    counts = cut_lineage(every.join(counts, "bucket", "left").na.fill(0))
    sums = counts.agg(*(F.sum(f"n{k}") for k in range(len(domains)))).first()
    return cut_lineage(counts.select("bucket", *(F.log((F.col(f"n{k}") + 0.5) / (n + 0.5 * BUCKETS)).alias(f"lp{k}") for k, n in enumerate(sums))))


def domain_shares(docs: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and the posterior ``p0``, ``p1``... of each domain, for each id of ``docs``.

    Texts without words belong to all domains alike. Rows that share an id
    count as one document.
    """
    every = docs.select("doc_id", F.explode_outer(words(F.col("text"))).alias("word"))
    every = every.select("doc_id", "word", F.when(F.col("word").isNotNull(), _bucket(F.col("word"))).alias("bucket"))
    every = every.join(F.broadcast(model), "bucket", "left")  # a row for each bucket, whatever the corpus
    sums = every.groupBy("doc_id").agg(F.count("word").alias("n_words"), *(F.coalesce(F.sum(f"lp{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(domains))))
    scores = [F.col(f"s{k}") for k in range(len(domains))]
    odds = [F.exp(s - F.greatest(*scores)) if len(scores) > 1 else F.lit(1.0) for s in scores]
    return sums.select("doc_id", "n_words", *((x / _add(odds)).alias(f"p{k}") for k, x in enumerate(odds)))


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], total_words: float | None = None, steps: int = 25) -> DataFrame:
    """How often to take each document so that domains get their ``weights`` of all words.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``domain`` for some documents. ``total_words`` is the size of the mix; by
    default it is the smallest for which no domain shrinks, so that domains
    grow and no text is dropped. Returns for each id of ``docs``: ``doc_id``,
    ``n_words``, ``shares`` (a map from domain to posterior), ``rate``, and
    ``copies``, the rate rounded up or down by a hash of the id so that sums
    stay right. Domains without any words are left out of the mix; without
    words at all, every rate is 1.
    """
    domains = sorted(d for d, w in weights.items() if w > 0)
    shares = cut_lineage(domain_shares(docs, learn_domains(docs, labels, domains), domains))
    p = [F.col(f"p{k}") for k in range(len(domains))]
    sums = lambda rate: [x or 0.0 for x in shares.agg(*(F.sum(rate * F.col("n_words") * x) for x in p)).first()]
    there = sums(F.lit(1.0))
    used = [k for k, n in enumerate(there) if n > 0]
    rate = F.lit(1.0)
    if used:
        part = {k: weights[domains[k]] / sum(weights[domains[j]] for j in used) for k in used}
        total = total_words or max(there[k] / part[k] for k in used)
        least = F.lit(0.0 if total_words else 1.0)
        now = there
        for _ in range(steps):
            lack = {k: (part[k] * total - now[k]) / there[k] for k in used}
            if max(abs(lack[k]) * there[k] for k in used) <= 1e-4 * total:
                break
            rate = F.greatest(least, rate + _add([p[k] * x for k, x in lack.items()]))
            now = sums(rate)
    rated = shares.withColumn("rate", rate)
    spread = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    named = F.create_map(*(x for k, d in enumerate(domains) for x in (F.lit(d), p[k])))
    return rated.select("doc_id", "n_words", named.alias("shares"), "rate", F.floor(F.col("rate") + spread).alias("copies"))


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as its ``copies`` in ``rates`` say; columns stay as they are."""
    own = rates.select(F.col("doc_id").alias("__rated_id"), F.col("copies").alias("__copies"))
    taken = docs.join(own, docs["doc_id"].eqNullSafe(own["__rated_id"])).where("__copies > 0")
    again = taken.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    return again.select(*(docs[c] for c in docs.columns))


#: Languages are the domains; the smaller ones get somewhat more than they have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates that mix all documents to ``LANGUAGE_WEIGHTS``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)
