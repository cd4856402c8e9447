"""The course catalogue as a list of SQL steps over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docforge import session
from docforge.plans import catalog
from docforge.plans import sources as src
from docforge.sources.readers import read_table, run_sql, table_path

#: ``(view name, SQL)`` in order. The folded tags take the name of the tag rows they were read from.
CATALOG_STEPS = [
    ("catalog_trainings", """
        SELECT training_object_id AS trainingObjectId, training_type AS trainingType,
               active_inactive_flag AS activeInactiveFlag, event_number AS eventNumber,
               training_title AS trainingTitle, CAST(training_hours AS DOUBLE) AS trainingHours,
               CAST(training_price AS DOUBLE) AS trainingPrice, training_provider AS trainingProvider,
               firm_or_local AS firmOrLocal, delivery_method AS deliveryMethod,
               course_owner_firmwide_learning AS courseOwnerFirmwideLearning,
               course_owner_local_office AS courseOwnerLocalOffice, klp_framework AS klpFramework,
               course_priority AS coursePriority, course_level AS courseLevel,
               target_audience AS targetAudience, training_description1 AS trainingDescription1,
               training_description2 AS trainingDescription2, source_system AS sourceSystem,
               training_availability AS trainingAvailability, source_deeplink AS sourceDeeplink,
               marketing_description AS marketingDescription,
               date_format(creation_date, "yyyy-MM-dd'T'HH:mm:ss'Z'") AS createDate,
               date_format(update_date, "yyyy-MM-dd'T'HH:mm:ss'Z'") AS updateDate,
               is_latest_training_version AS isLatestTrainingVersion,
               register_and_launch_deeplink AS registerAndLaunchDeeplink,
               training_version_relationship AS trainingVersionRelationship
        FROM training_ref"""),
    ("catalog_tags", f"""
        SELECT training_object_id AS taggedId, named_struct('{catalog.TAG_FIELD}', tag_type_tag_lineage) AS tag,
               date_format(update_date, "yyyy-MM-dd'T'HH:mm:ss'Z'") AS tagUpdateDate
        FROM training_taxonomy_tag
        WHERE training_object_id IS NOT NULL"""),
    # Counting first keeps a heavily tagged object's repeated tags out of the shuffle.
    ("catalog_tags", """
        SELECT taggedId, sort_array(flatten(collect_list(array_repeat(tag, CAST(n AS INT))))) AS trainingTaxonomies,
               max(latest) AS tagsUpdated
        FROM (SELECT taggedId, tag, count(*) AS n, max(tagUpdateDate) AS latest FROM catalog_tags GROUP BY taggedId, tag)
        GROUP BY taggedId"""),
    (None, """
        SELECT t.*, g.trainingTaxonomies, greatest(own.updated, g.tagsUpdated) AS lastUpdateDate
        FROM catalog_trainings t
        LEFT JOIN (SELECT trainingObjectId AS id, max(updateDate) AS updated FROM catalog_trainings GROUP BY trainingObjectId) own
          ON t.trainingObjectId <=> own.id
        LEFT JOIN catalog_tags g ON t.trainingObjectId = g.taggedId"""),
]


def catalog_from_sql_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue documents built by :data:`CATALOG_STEPS`, equal to those of ``plans.catalog``.

    Teams that keep their transformations as SQL can change a step without touching the others.
    """
    session.prepare(spark)
    for name in (src.TRAINING_REF, src.TRAINING_TAXONOMY_TAG):
        read_table(spark, table_path(source_dir, name), view=name)
    return run_sql(spark, CATALOG_STEPS)
