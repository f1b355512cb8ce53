"""Toxicity categories of texts, predicted one after the other by a chain of linear models.

Each model sees which words and word beginnings a text has and how probable all
earlier categories of the chain are. In training, those probabilities come from
models that haven't seen the text (out of fold), so that a later model doesn't
learn to trust them more than it should when texts are new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.stored import stored

# Labelled rows that the chain learns from, chosen by a hash of their ids; fewer are all used.
MOST_ROWS = 20_000
FOLDS = 3
# Features: the terms that tell most about each category, out of those in so many labelled texts.
TERMS_PER_CATEGORY, LEAST_TEXTS = 1000, 5


@dataclass(frozen=True)
class Chain:
    categories: tuple[str, ...]
    features: CountVectorizerModel | None
    models: tuple[LogisticRegressionModel, ...]


def _with_terms(docs: DataFrame) -> DataFrame:
    """Adds the distinct words of each text and, marked with a ^, their first four letters."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[^\p{L}\p{M}]+"))
    starts = F.transform("_words", lambda w: F.concat(F.lit("^"), F.substring(w, 1, 4)))
    return docs.withColumn("_words", words).withColumn("_terms", F.array_distinct(F.concat("_words", starts))).drop("_words")


def _telling_terms(texts: DataFrame, category: str) -> list[str]:
    """The terms whose presence changes the odds of a category most, by the likelihood ratio of their counts."""
    known = texts.where(F.col(category).isNotNull())
    rate = known.agg(F.avg(F.col(category).cast("double"))).first()[0]
    if not 0 < rate < 1:
        return []
    counts = known.select(F.explode("_terms").alias("term"), F.col(category).cast("long").alias("yes")).groupBy("term").agg(
        F.sum("yes").alias("yes"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)

    def part(seen, share):
        return F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)
    gain = part(F.col("yes"), rate) + part(F.col("n") - F.col("yes"), 1 - rate)
    return [row.term for row in counts.orderBy(gain.desc(), "term").limit(TERMS_PER_CATEGORY).select("term").collect()]


def _inputs(rows: DataFrame, earlier: tuple[str, ...]) -> DataFrame:
    """Adds one vector of a text's features and the probabilities of the earlier categories."""
    return VectorAssembler(inputCols=["_features", *(f"p_{c}" for c in earlier)], outputCol="_inputs").transform(rows)


def _fit(rows: DataFrame, category: str, earlier: tuple[str, ...]) -> LogisticRegressionModel:
    known = _inputs(rows.where(F.col(category).isNotNull()), earlier).select("_inputs", F.col(category).cast("double").alias("label"))
    return LogisticRegression(featuresCol="_inputs", elasticNetParam=1.0, regParam=5e-4, maxIter=20).fit(known)


def _apply(rows: DataFrame, model: LogisticRegressionModel, category: str, earlier: tuple[str, ...]) -> DataFrame:
    model = model.copy().setFeaturesCol("_inputs").setProbabilityCol("_p").setPredictionCol("").setRawPredictionCol("")
    found = model.transform(_inputs(rows, earlier))
    return found.withColumn(f"p_{category}", vector_to_array("_p")[1]).drop("_p", "_inputs")


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> Chain:
    """Learn the categories, columns of 0 and 1 in ``labels``, in their order; null means that a text isn't judged.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``. With fewer than LEAST_TEXTS labelled texts, or a
    category that isn't judged at all, there is no model, and every probability will be 0.
    """
    judged = labels.select(F.col("doc_id"), *categories)
    n = judged.count()
    chosen = judged.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, MOST_ROWS / max(n, 1))))
    texts = _with_terms(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # no more than about MOST_ROWS rows
    texts = stored(texts.select("doc_id", "_terms", *categories), "labelled-terms")
    there = texts.agg(F.count("*"), *(F.count(c) for c in categories)).first()
    if there[0] < LEAST_TEXTS or not all(there):
        return Chain(categories, None, ())
    terms = sorted({term for category in categories for term in _telling_terms(texts, category)} | {""})
    features = CountVectorizerModel.from_vocabulary(terms, "_terms", "_features").setBinary(True)
    rows = stored(features.transform(texts).drop("_terms").withColumn("_fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS))),
                  "labelled-features")
    models = []
    for k, category in enumerate(categories):
        earlier = categories[:k]
        models.append(_fit(rows, category, earlier))
        if k + 1 < len(categories):
            unseen = [_apply(rows.where(F.col("_fold") == fold), _fit(rows.where(F.col("_fold") != fold), category, earlier), category, earlier)
                      for fold in range(FOLDS)]
            joined = unseen[0]
            for more in unseen[1:]:
                joined = joined.union(more)
            rows = stored(joined, "out-of-fold")
    return Chain(categories, features, tuple(models))


def predict(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, p_...): each document's probability of each category, in a column named for it; the whole text counts.

    Null texts and texts without letters are given 0 for every category. Other columns of ``docs`` don't matter.
    """
    names = [f"p_{c}" for c in chain.categories]
    docs = docs.select("doc_id", "text")
    if chain.features is None:
        return docs.select("doc_id", *(F.lit(0.0).alias(name) for name in names))
    rows = chain.features.transform(_with_terms(docs)).drop("_terms")
    for k, (category, model) in enumerate(zip(chain.categories, chain.models, strict=True)):
        rows = _apply(rows, model, category, chain.categories[:k])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.select("doc_id", *(F.when(lettered, F.col(name)).otherwise(0.0).alias(name) for name in names))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, p_quality, p_toxic, toxic): ``toxic`` is true from a probability of one half.

    The chain runs over the two columns that ``labels`` judges: whether a text is well made, then whether it is toxic.
    """
    found = predict(docs, train(docs, labels, ("quality", "toxic")))
    return found.withColumn("toxic", F.col("p_toxic") >= 0.5)


def corpus_toxicity(spark, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    from auditlake.sources.tables import read_table
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
