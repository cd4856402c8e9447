"""Jobs that build the two collections and publish them behind stable names, export them as
JSON lines, and report the publish gate."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from docforge import session
from docforge.operators.documents import latest_per_key, to_json_documents
from docforge.plans import catalog, hierarchy
from docforge.plans import sources as src
from docforge.sinks.batched import (
    HIERARCHY_BATCH_BYTES,
    document_lines,
    read_json_lines,
    write_json_lines,
)
from docforge.sinks.bucketed import BucketedTable
from docforge.sinks.configured import write_documents
from docforge.sinks.publish import Collection, PublishResult

log = logging.getLogger(__name__)

ROLE_HIERARCHY = "role_hierarchy"
COURSE_CATALOG = "course_catalog"

#: Formats of the configured write with their writer options.
WRITE_FORMATS = {"json": {"ignoreNullFields": "false"}, "parquet": {}}
#: Documents created before this time are written first, the others appended.
FIRST_WRITE_BEFORE = "2022-01-01T00:00:00Z"

#: Default time for an incremental export of changed catalogue documents.
DEFAULT_CHANGED_SINCE = "2026-01-01T00:00:00Z"


def collections_root(spark: SparkSession, root: str | None = None) -> str:
    """Where collections live: ``root`` if given, else below the session's shared folder."""
    return root or f"{session.shared_root(spark)}/docforge/collections"


def publish_role_hierarchy(spark: SparkSession, source_dir: str, root: str | None = None
                           ) -> tuple[DataFrame, PublishResult]:
    """Build the hierarchy documents and publish them with ``jobRolePathId`` as document id.

    Only the result must have rows (an empty path table still publishes). Each write batch
    holds at most 1,000 documents and 5 MB of document JSON. Returns the built documents and
    the publish outcome.
    """
    docs = hierarchy.role_hierarchy_frame(spark, source_dir)
    coll = Collection(spark, collections_root(spark, root), ROLE_HIERARCHY)
    return docs, coll.publish(docs, id_col=hierarchy.HIERARCHY_ID, batch_bytes=HIERARCHY_BATCH_BYTES)


def publish_course_catalog(spark: SparkSession, source_dir: str, root: str | None = None, *,
                           training: DataFrame | None = None, tags: DataFrame | None = None,
                           counts: DataFrame | None = None) -> tuple[DataFrame, PublishResult]:
    """Build the catalogue documents and publish them as a full refresh without document ids.

    Both inputs and the result must have rows; otherwise the publish is skipped (not failed)
    and the names stay on the earlier versions. ``counts`` are the combined tag rows, for callers that have them.
    """
    session.prepare(spark)
    if training is None or tags is None:
        t, g = catalog.catalog_sources(spark, source_dir)
        training = t if training is None else training
        tags = g if tags is None else tags
    docs = catalog.build_from_counts(training, catalog.tag_counts(tags) if counts is None else counts)
    coll = Collection(spark, collections_root(spark, root), COURSE_CATALOG)
    result = coll.publish(docs, required={src.TRAINING_REF: training, src.TRAINING_TAXONOMY_TAG: tags})
    return docs, result


def role_hierarchy_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hierarchy documents, published by path id as a side effect; returns every built row."""
    docs, _ = publish_role_hierarchy(spark, source_dir, root)
    return docs


def course_catalog_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Catalogue documents, published as a side effect; returns the rows now being served."""
    docs, result = publish_course_catalog(spark, source_dir, root)
    if result.published:
        return Collection(spark, collections_root(spark, root), COURSE_CATALOG).read_version(result.version)
    return docs


def role_hierarchy_publish(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The hierarchy collection as readers see it after a publish: one document per path id."""
    _, result = publish_role_hierarchy(spark, source_dir, root)
    return Collection(spark, collections_root(spark, root), ROLE_HIERARCHY).served_after(result)


def hierarchy_publish_chosen_documents(spark: SparkSession, source_dir: str, root: str | None = None,
                                       order_by: Sequence[str] = ("jrpToDate", "jrscToDate", "jrcToDate"), on_null_id: str = "keep") -> DataFrame:
    """The hierarchy published by path id, where the document valid longest wins and those without an id all stay."""
    served = Collection(spark, root or session.fresh_folder(spark, "collections"), ROLE_HIERARCHY)
    result = served.publish(hierarchy.role_hierarchy_frame(spark, source_dir), id_col=hierarchy.HIERARCHY_ID, order_by=order_by,
                            on_null_id=on_null_id, batch_bytes=HIERARCHY_BATCH_BYTES)
    log.info("collection %s: %d documents have no id (%s)", ROLE_HIERARCHY, result.n_without_id, on_null_id)
    return served.served_after(result)


def course_catalog_publish(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The catalogue collection as readers see it after a full-refresh publish."""
    _, result = publish_course_catalog(spark, source_dir, root)
    return Collection(spark, collections_root(spark, root), COURSE_CATALOG).served_after(result)


_ALL_SCHEMA = StructType([
    StructField("collection", StringType()),
    StructField("n_result_rows", LongType()),
    StructField("published", BooleanType()),
    StructField("skip_reason", StringType()),
])


def publish_all_collections(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish both collections in one run; one summary row per collection.

    A skipped collection does not stop the other, and a skip is not a failure.
    """
    outcomes = []
    for name, publish in ((ROLE_HIERARCHY, publish_role_hierarchy), (COURSE_CATALOG, publish_course_catalog)):
        docs, result = publish(spark, source_dir, root)
        built = result.n_result_rows
        # A publish skipped for an empty input has not built anything yet.
        outcomes.append((name, docs.count() if built is None else built, result.published, result.skip_reason))
    return spark.createDataFrame(outcomes, _ALL_SCHEMA)


def publish_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts behind each collection's publish decision, with the non-empty check.

    All counts are computed in one Spark job (a union of global aggregates).
    """
    session.prepare(spark)
    plan = [
        (ROLE_HIERARCHY, src.ROLE_SUBCATEGORY, src.load(spark, source_dir, src.ROLE_SUBCATEGORY), False),
        (ROLE_HIERARCHY, src.ROLE_CATEGORY, src.load(spark, source_dir, src.ROLE_CATEGORY), False),
        (ROLE_HIERARCHY, src.ROLE_PATH, src.load(spark, source_dir, src.ROLE_PATH), False),
        (ROLE_HIERARCHY, "result", hierarchy.role_hierarchy_frame(spark, source_dir), True),
        (COURSE_CATALOG, src.TRAINING_REF, src.load(spark, source_dir, src.TRAINING_REF), True),
        (COURSE_CATALOG, src.TRAINING_TAXONOMY_TAG, src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG), True),
        (COURSE_CATALOG, "result", catalog.course_catalog_frame(spark, source_dir), True),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(coll).alias("collection"), F.lit(name).alias("input"), "n_rows",
        F.lit(required).alias("required"))
        for coll, name, df, required in plan]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", (F.col("n_rows") > 0) | ~F.col("required"))


def role_hierarchy_json_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hierarchy document as JSON text, with its path id as document id."""
    docs = hierarchy.role_hierarchy_frame(spark, source_dir)
    return to_json_documents(docs, hierarchy.HIERARCHY_ID)


def course_catalog_json_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue document as JSON text, nested taxonomies and NULL fields included."""
    return to_json_documents(catalog.course_catalog_frame(spark, source_dir))


def course_catalog_batched_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export the catalogue as JSON-lines files of at most 1,000 documents; returns the lines read back."""
    target = target or session.fresh_folder(spark, "exports/course_catalog")
    lines = document_lines(catalog.course_catalog_frame(spark, source_dir))
    write_json_lines(spark, lines, target)
    return read_json_lines(spark, target).select(F.col("value").alias("doc"))


def role_hierarchy_batched_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export hierarchy documents with ids as JSON lines, in batches of at most 1,000 documents
    and 5 MB; returns ``(docId, doc)`` read back from the files."""
    target = target or session.fresh_folder(spark, "exports/role_hierarchy")
    lines = document_lines(hierarchy.role_hierarchy_frame(spark, source_dir), hierarchy.HIERARCHY_ID)
    write_json_lines(spark, lines, target, batch_bytes=HIERARCHY_BATCH_BYTES)
    back = read_json_lines(spark, target)
    return back.select(F.get_json_object("value", "$.docId").cast("long").alias("docId"),
                       F.get_json_object("value", "$.doc").alias("doc"))


def catalog_configured_write(spark: SparkSession, source_dir: str, root: str | None = None,
                             formats: Mapping[str, Mapping[str, str]] = WRITE_FORMATS) -> DataFrame:
    """Write the catalogue to one target per format, older documents first and the others appended.

    Returns the rows read back from all targets, with the ``format`` that names the target.
    """
    root = root or session.fresh_folder(spark, "exports/configured")
    docs = catalog.course_catalog_frame(spark, source_dir)
    older = F.coalesce(F.col("createDate") < FIRST_WRITE_BEFORE, F.lit(False))
    cached = docs.persist()
    try:
        for fmt, options in formats.items():
            write_documents(cached.where(older), fmt, f"{root}/{fmt}", mode="overwrite", options=options)
            write_documents(cached.where(~older), fmt, f"{root}/{fmt}", mode="append", options=options)
    finally:
        cached.unpersist()
    back = [spark.read.format(fmt).schema(docs.schema).load(f"{root}/{fmt}").select(F.lit(fmt).alias("format"), "*") for fmt in formats]
    return reduce(DataFrame.unionByName, back)


def latest_training_versions_of(docs: DataFrame) -> DataFrame:
    """One catalogue document per training id: the one with the greatest ``updateDate``."""
    return latest_per_key(docs, "trainingObjectId", "updateDate")


def latest_training_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One catalogue document per non-NULL training id, the version updated last."""
    return latest_training_versions_of(catalog.course_catalog_frame(spark, source_dir))


def catalog_changed_since(spark: SparkSession, source_dir: str, since: str = DEFAULT_CHANGED_SINCE) -> DataFrame:
    """Catalogue documents whose last update is after ``since`` (document time text).

    A tag changed after ``since`` brings its whole document, because the last update already
    counts the tags. Document times compare correctly as text (fixed width, UTC).
    """
    docs = catalog.course_catalog_frame(spark, source_dir)
    return docs.where(F.col(catalog.LAST_UPDATE) > F.lit(since))


def hierarchy_upsert_by_path_id(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the hierarchy documents into a new keyed table by path id; returns the table.

    Documents without a path id are not merged; their number is logged. Rerunning the merge
    replaces the same documents and adds no rows.
    """
    root = (root or session.fresh_folder(spark, "keyed")).rstrip("/")
    table = BucketedTable(spark, f"{root}/role_hierarchy_by_path", hierarchy.HIERARCHY_ID)
    without_id = table.upsert(hierarchy.role_hierarchy_frame(spark, source_dir), f"{root}/_staging")
    log.info("keyed table %s: %d documents without a path id were not merged", table.location, without_id)
    return table.read().select(hierarchy.HIERARCHY_FIELDS)
