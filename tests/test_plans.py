"""Plan shape: built-in expressions only, pruned scans, pushed filters, bounded shuffles."""

import contextlib
import io
import re

import pytest

from docforge.plans import catalog, hierarchy, publishing, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("build", [hierarchy.role_hierarchy_frame, catalog.course_catalog_frame,
                                   publishing.course_catalog_json_documents, quality.repeated_path_ids,
                                   catalog.training_last_update])
def test_document_plans_run_in_the_jvm(spark, sf_small, build):
    text = plan_text(build(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_catalogue_shuffles_are_bounded(spark, sf_small, no_broadcast):
    text = plan_text(catalog.course_catalog_frame(spark, sf_small), "simple")
    exchanges = re.findall(r"Exchange hashpartitioning", text)
    assert len(exchanges) <= 4
    assert "Window" not in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan_text(catalog.greatest_update_per_row(spark, sf_small), "simple")
    assert "ReadSchema: struct<training_object_id:string,update_date:timestamp_ntz>" in text
    text = plan_text(catalog.training_tag_arrays(spark, sf_small), "simple")
    assert "ReadSchema: struct<training_object_id:string,tag_type_tag_lineage:string,update_date:timestamp_ntz>" in text


def test_filters_reach_the_scan(spark, sf_small):
    text = plan_text(quality.dangling_category_references(spark, sf_small), "simple")
    assert "IsNotNull(job_role_category_id)" in text


def test_hierarchy_fanout_is_inner_plus_anti_join(spark, sf_small, no_broadcast):
    text = plan_text(hierarchy.role_hierarchy_frame(spark, sf_small), "simple")
    assert re.search(r"SortMergeJoin .*Inner", text)
    assert re.search(r"SortMergeJoin .*LeftAnti", text)
    assert "Window" not in text


def test_facet_counts_combine_tag_rows_before_joining_by_training(spark, sf_small, no_broadcast):
    text = plan_text(quality.tag_facet_training_counts(spark, sf_small), "simple")
    assert re.search(r"Exchange hashpartitioning\(training_object_id#\d+L?, tag_type_tag_lineage#\d+", text)
