"""The whole corpus pipeline on a small table.  All texts are made up."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from areastats.llm import exact, leakage, near
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, kept string, digest string, copy string, leaking string"
QUESTION = "Which old river runs past the seven green mills before it meets the cold sea?"


def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)


def texts_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    base = prose(1, 80)
    near_copy = base + " end"
    rows = [(1, base), (2, base), (2, "only here"), (None, "no id"), (None, " no id "), (None, None), (3, ""), (4, near_copy),
            (4, prose(2, 60)), (5, f"{prose(3, 30)} {QUESTION}"), (5, prose(4, 30))]
    docs = exact.drop_exact_copies(table(spark, rows))
    assert docs.columns == table(spark, []).columns
    found = texts_of(docs)
    assert found == sorted([(1, base), (2, "only here"), (None, " no id "), (3, ""), *rows[7:]], key=str)
    after = texts_of(near.drop_near_copies(docs))
    assert len(after) == len(found) - 1 and set(found) - set(after) <= {(1, base), (4, near_copy)}
    benchmark = spark.createDataFrame([(1, QUESTION), (2, "river"), (3, None)], "item_id long, text string")
    left = texts_of(leakage.drop_leaking_documents(docs, benchmark))
    assert set(found) - set(left) == {rows[9]}


def test_a_text_that_occurs_once_survives_all_stages(spark, tmp_path):
    good = [(i, prose(100 + i, 90)) for i in range(60)]
    bad = [(1000 + i, "### 0 $$ %%% zz1 " * (20 + i)) for i in range(60)]
    odd = [(3, good[4][1]), (7, prose(900, 90)), (7, None), (None, prose(901, 90)), (500, f"{prose(902, 60)} {QUESTION}"), (501, good[5][1] + " x")]
    table(spark, [*good, *bad, *odd]).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(d, int(d < 1000), 0) for d, _ in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    ids = [r.doc_id for r in found.select("doc_id").where(F.size("ids") > 0).collect()]
    assert sorted(x for x in ids if x is not None and x < 500) == sorted([*(3 if d == 4 else d for d, _ in good), 7])
    assert None in ids and 500 not in ids and 501 not in ids and not [x for x in ids if x and x >= 1000]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
