"""Suggest taxonomy tags for untagged training objects from their text.

A multinomial naive Bayes model (Spark MLlib) learns, from tagged training objects, how the
words of titles and descriptions go with each tag, and ranks tags for every untagged object.

* Words come from built-in string functions (markup removed, lower-cased, split on anything
  that is not a letter or digit), English stop words dropped, hashed into a fixed-width count
  vector. All of it runs in the JVM.
* Word counts are summed per training id with a partial aggregate, so an id with many rows
  costs one combined vector, not one example per row.
* Examples are the distinct ``(id, tag)`` pairs joined to the id's vector: one row per tag of
  an id, never a pairing of rows within an id. They are cached on local disk only while the model trains,
  because training reads them more than once; lost cached blocks are recomputed by Spark.
* The model is one weight per (tag, hashed word): its size depends on the tag vocabulary and
  the hash width, not on the number of rows. Tags are learned in their normal form, which levels
  off while spellings keep growing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IndexToString, Normalizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from docforge import session
from docforge.functions import normal_tag_form
from docforge.plans import sources as src
from docforge.sources.readers import read_table, table_path

log = logging.getLogger(__name__)

KEY = "training_object_id"
TEXT_COLUMNS = ["training_title", "training_description1", "training_description2", "marketing_description"]
OUTLINE_TEXT_COLUMNS = ["training_title", "training_description"]
#: Width of the hashed word vectors, whatever the number of tags or rows.
NUM_FEATURES = 1 << 10
#: Tags suggested per untagged training object.
TOP_K = 5
#: Words that a text counts as, however long it is; a long description is no more certain than a short one.
TEXT_WORDS = 25
#: Every tag starts with this many words spread as in all texts together, so a tag departs from
#: its base rate only as far as its own words bear it out.
PRIOR_WORDS = 1_000
#: Weight of such a start as an example; it must not count as a tagged object.
PRIOR_WEIGHT = 1e-6
#: Tags suggested per held-out outline when accuracy is measured.
MEASURED_TOP_K = 3


def word_list(*cols: str) -> Column:
    """Lower-cased words of the given text columns, markup removed."""
    text = F.lower(F.concat_ws(" ", *[F.col(c) for c in cols]))
    plain = F.regexp_replace(text, r"<[^>]*>|&[a-z#0-9]+;", " ")
    words = F.split(plain, r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def id_features(training: DataFrame, width: int = NUM_FEATURES, columns: Sequence[str] = tuple(TEXT_COLUMNS)) -> DataFrame:
    """``(training_object_id, features)``: hashed word counts summed over the id's rows."""
    words = training.where(F.col(KEY).isNotNull()).select(KEY, word_list(*columns).alias("words"))
    kept = StopWordsRemover(inputCol="words", outputCol="kept").transform(words)
    hashed = HashingTF(inputCol="kept", outputCol="tf", numFeatures=width).transform(kept)
    summed = hashed.groupBy(KEY).agg(Summarizer.sum(F.col("tf")).alias("counts"))
    shares = Normalizer(p=1.0, inputCol="counts", outputCol="shares").transform(summed)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense([float(TEXT_WORDS)] * width), inputCol="shares", outputCol="features")
    return scaled.transform(shares).select(KEY, "features")


def tag_pairs(tags: DataFrame, column: str) -> DataFrame:
    """Distinct ``training_object_id, tag`` of all tag rows that have both, tags in their normal form."""
    return (tags.where(F.col(KEY).isNotNull() & F.col(column).isNotNull())
            .select(KEY, normal_tag_form(F.col(column)).alias("tag")).distinct())


def likeliest(shares: Column, top_k: int) -> Column:
    """``neg, label`` of the ``top_k`` greatest numbers in an array: the number with its sign turned and its position.

    Equal numbers keep their order. Only plain numbers are sorted, and structs are made for those at least as great as the last
    one wanted, because there is one number for every tag.
    """
    last = F.coalesce(F.try_element_at(F.sort_array(shares), F.lit(-top_k)), F.lit(0.0))
    # As the variable of a lambda, the bound is computed once and not for every number.
    great = F.transform(F.array(last), lambda least: F.filter(
        F.transform(shares, lambda p, i: F.when(p >= least, F.struct((-p).alias("neg"), i.alias("label")))), lambda x: x.isNotNull()))[0]
    return F.slice(F.array_sort(great), 1, top_k)


def rank_tags(features: DataFrame, pairs: DataFrame, unknown: DataFrame, top_k: int) -> DataFrame:
    """``training_object_id, rank, suggested_tag, score``: the likeliest tags of every row of ``unknown``.

    Learned from the ``features`` of the ids in ``pairs``.
    """
    indexer = StringIndexer(inputCol="tag", outputCol="label", stringOrderType="frequencyDesc").fit(pairs)
    examples = indexer.transform(pairs.join(features, KEY)).persist(StorageLevel.DISK_ONLY)
    try:
        total = examples.agg(Summarizer.sum(F.col("features"))).first()[0].toArray()
        start = (total + 1) / (total + 1).sum() * (PRIOR_WORDS / PRIOR_WEIGHT)
        starts = examples.sparkSession.range(len(indexer.labelsArray[0])).select(
            F.col("id").cast("double").alias("label"), array_to_vector(F.lit(start.tolist())).alias("features"), F.lit(PRIOR_WEIGHT).alias("weight"))
        weighted = examples.select("label", "features", F.lit(1.0).alias("weight")).unionByName(starts)
        model = NaiveBayes(modelType="multinomial", smoothing=0.0, featuresCol="features", labelCol="label", weightCol="weight").fit(weighted)
    finally:
        examples.unpersist()
    scored = model.transform(unknown).select(KEY, vector_to_array("probability").alias("p"))
    ranked = scored.select(KEY, likeliest(F.col("p"), top_k).alias("best"))
    exploded = ranked.select(KEY, F.posexplode("best").alias("pos", "b")).select(
        KEY, (F.col("pos") + 1).alias("rank"), F.col("b.label").cast("double").alias("label"),
        (-F.col("b.neg")).alias("score"))
    names = IndexToString(inputCol="label", outputCol="suggested_tag", labels=indexer.labelsArray[0])
    return names.transform(exploded).select(KEY, "rank", "suggested_tag", "score")


def suggest_tags(training: DataFrame, tags: DataFrame, *, top_k: int = TOP_K) -> DataFrame:
    """Ranked tag suggestions ``(training_object_id, rank, suggested_tag, score)`` for every
    training id that has no tag row, learned from the ids that have."""
    pairs = tag_pairs(tags, src.TAG_COLUMNS[1])
    features = id_features(training)
    tagged_ids = pairs.select(F.col(KEY).alias("__k")).distinct()
    untagged = features.join(tagged_ids, F.col(KEY) == F.col("__k"), "left_anti")
    return rank_tags(features, pairs, untagged, top_k)


def _hits(true: DataFrame, suggested: DataFrame) -> DataFrame:
    """Held-out ids with their true tags, the suggested ones, and whether the two share one."""
    found = true.join(suggested, KEY, "left").withColumn("suggested_tags", F.coalesce("suggested_tags", F.array().cast("array<string>")))
    return found.select(KEY, "true_tags", "suggested_tags", F.arrays_overlap("true_tags", "suggested_tags").alias("hit"))


def holdout_accuracy(outlines: DataFrame, tags: DataFrame, held_out: Column, *, tag: str = "tag", top_k: int = MEASURED_TOP_K) -> DataFrame:
    """Suggestions for the held-out tagged outlines, learned from the other tagged ones, and the share that hit.

    Returns ``training_object_id, true_tags, suggested_tags, hit, hit_share``. The share that the most frequent learned tags
    would reach is logged for comparison. Outlines without a tag are left out.
    """
    pairs = tag_pairs(tags, tag).join(outlines.select(KEY).distinct(), KEY, "left_semi")
    features = id_features(outlines, columns=OUTLINE_TEXT_COLUMNS)
    learned, true = pairs.where(~held_out), pairs.where(held_out).groupBy(KEY).agg(F.sort_array(F.collect_set("tag")).alias("true_tags"))
    frequent = [r["tag"] for r in learned.groupBy("tag").count().orderBy(F.desc("count"), "tag").limit(top_k).collect()]
    if frequent:
        ranked = rank_tags(features, learned, features.join(true, KEY, "left_semi"), top_k)
        suggested = ranked.groupBy(KEY).agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "suggested_tag"))), lambda x: x["suggested_tag"]).alias("suggested_tags"))
    else:
        suggested = true.select(KEY, F.array().cast("array<string>").alias("suggested_tags"))
    popular = F.array(*map(F.lit, frequent)).cast("array<string>")
    baseline = true.agg(F.avg(F.arrays_overlap("true_tags", popular).cast("double"))).first()[0]
    log.info("always suggesting %s hits a true tag for %s of the held-out outlines", frequent, baseline)
    hits = _hits(true, suggested)
    return hits.withColumn("hit_share", hits.agg(F.avg(F.col("hit").cast("double"))).scalar())


def tag_suggestion_holdout_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well tags are suggested for the outlines whose id ends in 0 or 5, learning from all others."""
    session.prepare(spark)
    outlines, tags = (read_table(spark, table_path(source_dir, t)) for t in ("training_outline", "training_outline_tag"))
    return holdout_accuracy(outlines, tags, F.col(KEY).rlike("[05]$"))


def untagged_training_tag_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top tag suggestions for each untagged training object of the sources in ``source_dir``."""
    session.prepare(spark)
    return suggest_tags(src.load(spark, source_dir, src.TRAINING_REF),
                        src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG))
