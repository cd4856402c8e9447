"""Change-aware maintenance of the catalogue: version comparison, keyed merges and incremental
refreshes that rebuild only the documents of training ids touched by changed source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge import session
from docforge.operators.documents import latest_per_key
from docforge.plans import catalog, hierarchy
from docforge.plans import sources as src
from docforge.sinks.publish import Collection, PublishResult, replace_groups

#: Fields whose change marks a catalogue document as changed between two versions.
DIFF_FIELDS = ["updateDate", catalog.LAST_UPDATE, catalog.TAXONOMIES]


def version_diff(previous: DataFrame, current: DataFrame, key: str,
                 compare: Sequence[str] = tuple(DIFF_FIELDS)) -> DataFrame:
    """Keys added, removed or changed between two keyed versions (one row per key each side).

    ``changed`` means the key is on both sides and some ``compare`` field differs, with NULL
    equal to NULL. Unchanged keys are not listed. One full outer join on the key.
    """
    p = previous.select(F.col(key).alias("__pk"), *[F.col(c).alias(f"__p_{c}") for c in compare])
    c = current.select(F.col(key).alias("__ck"), *[F.col(x).alias(f"__c_{x}") for x in compare])
    joined = p.join(c, F.col("__pk") == F.col("__ck"), "full")
    differs: Column = F.lit(False)
    for x in compare:
        differs = differs | ~F.col(f"__p_{x}").eqNullSafe(F.col(f"__c_{x}"))
    status = (F.when(F.col("__pk").isNull(), "added").when(F.col("__ck").isNull(), "removed")
              .when(differs, "changed"))
    return (joined.select(F.coalesce("__ck", "__pk").alias(key), status.alias("status"))
            .where(F.col("status").isNotNull()))


def latest_version_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Training ids whose latest catalogue document was added, removed or changed between two builds.

    The documents of an id share its tags and last update, and the latest one has the greatest ``updateDate``
    whichever of several equal ones is taken. So the compared fields are enough to find it, and the texts
    of the documents are neither sorted nor moved.
    """
    key = "trainingObjectId"
    return version_diff(*(latest_per_key(docs.select(key, *DIFF_FIELDS), key, "updateDate") for docs in (previous, current)), key)


def document_set_diff(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Keys whose set of distinct documents was added, removed or changed; a key may have several.

    Documents are equal when all fields are, NULL equal to NULL. Rows without a key are left out.
    """
    sides = (previous.withColumn("__old", F.lit(True)).withColumn("__new", F.lit(False))
             .unionByName(current.withColumn("__old", F.lit(False)).withColumn("__new", F.lit(True))))
    once = (sides.where(F.col(key).isNotNull()).groupBy(*previous.columns)
            .agg(F.max("__old").alias("__old"), F.max("__new").alias("__new")))
    status = (F.when(~F.max("__old"), "added").when(~F.max("__new"), "removed")
              .when(~F.min(F.col("__old") & F.col("__new")), "changed"))
    return once.groupBy(key).agg(status.alias("status")).where(F.col("status").isNotNull())


def valid_on(df: DataFrame, day: str) -> DataFrame:
    """Rows whose validity covers ``day``; a missing end is open."""
    date = F.lit(day).cast("date")
    return df.where((F.col("from_date").isNull() | (F.to_date("from_date") <= date))
                    & (F.col("to_date").isNull() | (F.to_date("to_date") >= date)))


def hierarchy_version_diff(spark: SparkSession, source_dir: str, root: str | None = None,
                           published_on: str = "2020-01-01", rebuilt_on: str = "2022-01-01") -> DataFrame:
    """Path ids added, removed or changed between the hierarchy published on one day and the build
    of a later day, to review a refresh before it is published."""
    session.prepare(spark)
    before, after = (hierarchy.build_role_hierarchy(*(valid_on(t, day) for t in hierarchy.hierarchy_sources(spark, source_dir)))
                     for day in (published_on, rebuilt_on))
    served = Collection(spark, root or session.fresh_folder(spark, "collections"), "role_hierarchy")
    result = served.publish(before)
    published = served.read_version(result.version) if result.published else before
    return document_set_diff(published, after, hierarchy.HIERARCHY_ID)


def changed_rows(df: DataFrame, since: str) -> DataFrame:
    """Rows updated at or after ``since`` (a timestamp text); rows without a time are unchanged."""
    return df.where(F.col("update_date") >= F.to_timestamp_ntz(F.lit(since)))


def _rebuild(collection: Collection, training: DataFrame, tags: DataFrame, touched: DataFrame, null_group: bool,
             note: str | None) -> PublishResult:
    """Publish the catalogue with the documents of the ids in ``touched`` built anew from all of their rows."""
    key = catalog.KEY
    training = training.select(src.TRAINING_COLUMNS)
    t_touched = training.join(touched, F.col(key) == F.col("__t"), "left_semi")
    if null_group:
        t_touched = t_touched.unionByName(training.where(F.col(key).isNull()))
    g_touched = tags.join(touched, F.col(key) == F.col("__t"), "left_semi")
    return replace_groups(collection, catalog.build_course_catalog(t_touched, g_touched), touched, "trainingObjectId",
                          include_null_group=null_group, note=note)


def refresh_catalog(collection: Collection, training: DataFrame, tags: DataFrame, since: str) -> PublishResult:
    """Refresh a published catalogue from sources whose rows changed at or after ``since``.

    Touched ids are those occurring in a changed training or tag row. Their documents are
    rebuilt from all of their rows; the other documents stay in the files they are in. The new version's log
    entry records ``since`` as the change boundary for the next refresh. Training rows without an id form one
    group; it is rebuilt when a changed training row has no id.
    """
    key = catalog.KEY
    touched = (changed_rows(training, since).select(F.col(key).alias("__t"))
               .unionByName(changed_rows(tags, since).select(F.col(key).alias("__t")))
               .where(F.col("__t").isNotNull()).distinct())
    null_group = not changed_rows(training, since).where(F.col(key).isNull()).isEmpty()
    return _rebuild(collection, training, tags, touched, null_group, f"changes_since={since}")


def source_state(rows: DataFrame, key: str) -> DataFrame:
    """``key, row, n``: how often each row content occurs, as a hash. Small enough to keep from one load to the next."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # The hash passes over NULLs, so which columns are NULL counts as content too.
    return (rows.select(F.col(key).alias("key"), F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("row"))
            .groupBy("key", "row").agg(F.count("*").alias("n")))


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys, NULL included, whose rows differ between two source states: added, deleted, changed or repeated more or less often."""
    return (before.unionByName(after.withColumn("n", -F.col("n"))).groupBy("key", "row").agg(F.sum("n").alias("n"))
            .where("n <> 0").select("key").distinct())


def align_catalog(collection: Collection, training: DataFrame, tags: DataFrame, training_before: DataFrame,
                  tags_before: DataFrame) -> tuple[PublishResult, DataFrame | None]:
    """Bring a published catalogue into line with its sources, deleted rows included.

    ``training_before`` and ``tags_before`` are the :func:`source_state` of the sources that the current version was
    built from. Only documents of ids whose rows differ are written. Also returns ``trainingObjectId, outcome`` of these ids:
    ``removed``, ``replaced`` or ``added``. If a source is empty now, nothing is published and there is no such frame.
    """
    for name, frame in ((src.TRAINING_REF, training), (src.TRAINING_TAXONOMY_TAG, tags)):
        if frame.isEmpty():
            return PublishResult(collection.name, False, skip_reason=name), None
    training_keys = changed_keys(training_before, source_state(training, catalog.KEY))
    # Tags without an id belong to no document.
    touched = (training_keys.unionByName(changed_keys(tags_before, source_state(tags, catalog.KEY)).where("key IS NOT NULL"))
               .select(F.col("key").alias("__t")).distinct())
    before = collection.read()
    null_group = not training_keys.where("key IS NULL").isEmpty()
    result = _rebuild(collection, training, tags, touched, null_group, "aligned")
    ids = [df.join(touched, F.col("trainingObjectId").eqNullSafe(F.col("__t")), "left_semi").select("trainingObjectId").distinct()
           for df in (before, collection.served_after(result))]
    sides = ids[0].withColumn("side", F.lit(1)).unionByName(ids[1].withColumn("side", F.lit(2)))
    total = F.sum("side")
    return result, sides.groupBy("trainingObjectId").agg(F.when(total == 1, "removed").when(total == 2, "added").otherwise("replaced").alias("outcome"))


def last_change_boundary(collection: Collection) -> str | None:
    """The change boundary recorded by the newest refresh, if any."""
    notes = [e["note"] for e in collection.history() if (e.get("note") or "").startswith("changes_since=")]
    return notes[-1].split("=", 1)[1] if notes else None
