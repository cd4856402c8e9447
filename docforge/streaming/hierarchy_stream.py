"""Build the role hierarchy documents while path rows arrive as a stream.

Sub-categories and categories are static. Each micro-batch adds its path rows, marked with its epoch,
to a table bucketed by sub-category; a replayed epoch replaces its own rows, so it counts once. The
documents of every sub-category the batch touches are then rebuilt from all stored paths of that
sub-category and replace its earlier documents in a bucketed table, which rewrites only the
hash buckets those sub-categories fall in. A childless sub-category's single row with NULL path
fields is retracted as soon as its first path arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge import session
from docforge.plans import hierarchy
from docforge.plans import sources as src
from docforge.sinks.bucketed import DEFAULT_BUCKETS, BucketedTable
from docforge.streaming.sources import read_table_stream


class PathStreamHierarchy:
    def __init__(self, spark: SparkSession, category: DataFrame, subcategory: DataFrame, work: str,
                 buckets: int | None = DEFAULT_BUCKETS):
        self.spark = spark
        self.category = category
        self.subcategory = subcategory
        self.work = work.rstrip("/")
        self.paths = BucketedTable(spark, f"{self.work}/paths", "job_role_sub_category_id", buckets)
        self.documents = BucketedTable(spark, f"{self.work}/hierarchy_documents", "jobRoleSubCategoryId", buckets)
        self.staging = f"{self.work}/_staging"
        self.checkpoint = f"{self.work}/checkpoint"

    def initialize(self, path_schema) -> None:
        if not self.documents.exists():
            no_paths = self.spark.createDataFrame([], path_schema)
            docs = hierarchy.build_role_hierarchy(self.category, self.subcategory, no_paths)
            self.documents.write_all(docs, self.staging)

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        # Paths without a sub-category are part of no document.
        batch = batch.select(*src.PATH_COLUMNS, F.lit(epoch_id).cast("long").alias("epoch")).where("job_role_sub_category_id IS NOT NULL")
        touched = batch.select(F.col("job_role_sub_category_id").alias("__t")).distinct()
        if self.paths.exists():
            earlier = self.paths.read_keys(touched).where(F.col("epoch") != epoch_id)
            self.paths.replace_keys(earlier.unionByName(batch), touched, self.staging)
        else:
            self.paths.write_all(batch, self.staging)
        if not self.documents.exists():
            docs = hierarchy.build_role_hierarchy(self.category, self.subcategory, self.paths.read().drop("epoch"))
            self.documents.write_all(docs, self.staging)
            return
        if touched.isEmpty():
            return
        subs = self.subcategory.join(touched, F.col("job_role_sub_category_id") == F.col("__t"), "left_semi")
        rebuilt = hierarchy.build_role_hierarchy(self.category, subs, self.paths.read_keys(touched).drop("epoch"))
        self.documents.replace_keys(rebuilt, touched.select(F.col("__t").cast("long")), self.staging)

    def run(self, path_stream: DataFrame) -> None:
        """Process every path row available now, then stop; resumes from the checkpoint.

        The first micro-batch publishes the whole collection; later ones replace the documents
        of the sub-categories they touch.
        """
        query = (path_stream.writeStream.option("checkpointLocation", self.checkpoint)
                 .foreachBatch(self.apply_batch).trigger(availableNow=True).start())
        query.awaitTermination()
        self.initialize(path_stream.schema)

    def held_documents(self) -> DataFrame:
        return self.documents.read().select(hierarchy.HIERARCHY_FIELDS)


def role_path_stream_hierarchy(spark: SparkSession, source_dir: str, work: str | None = None, *,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Stream the path table against static category tables; returns the documents held."""
    session.prepare(spark)
    job = PathStreamHierarchy(spark, src.load(spark, source_dir, src.ROLE_CATEGORY),
                              src.load(spark, source_dir, src.ROLE_SUBCATEGORY),
                              work or session.fresh_folder(spark, "streams/path_hierarchy"))
    job.run(read_table_stream(spark, source_dir, src.ROLE_PATH, files_per_trigger=files_per_trigger))
    return job.held_documents()
