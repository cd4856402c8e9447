import pytest

from docforge.operators.documents import dedupe_by_id
from docforge.plans import catalog
from docforge.sinks.publish import Collection


def test_choice_of_documents_and_rows_without_an_id(spark, scratch):
    rows = [(1, "2020", "b"), (1, None, "z"), (1, "2020", "c"), (2, None, "x"), (None, "n", "n"), (None, "n", "n")]
    docs = spark.createDataFrame(rows, "id int, day string, v string").repartition(3)
    chosen = [(1, "2020", "c"), (2, None, "x")]

    def result(**options):
        return sorted((tuple(r) for r in dedupe_by_id(docs, "id", **options).collect()), key=str)

    assert result(order_by=["day"]) == chosen
    assert result(order_by=["v"]) == [(1, None, "z"), (2, None, "x")]
    assert result(order_by=["day"], on_null_id="keep") == [*chosen, (None, "n", "n"), (None, "n", "n")]
    coll = Collection(spark, scratch, "strict")
    for stops in (lambda: result(on_null_id="error"), lambda: coll.publish(docs, id_col="id", on_null_id="error")):
        with pytest.raises(ValueError, match="2 documents have no id"):
            stops()
    assert coll.state() is None
    assert coll.publish(docs, id_col="id", on_null_id="keep").n_written == 4
