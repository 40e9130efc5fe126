"""The corpus pipeline on the smallest tables: what its stages keep and return."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf001):
    documents = corpus_pipeline.jobs.read(spark, sf001, "documents").withColumnRenamed("source", "score")
    docs, sizes = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf001), name)
        assert docs.columns == documents.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] // 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_take_empty_tables(spark, sf001):
    docs = corpus_pipeline.jobs.read(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_texts_stay_in_place_where_no_doc_id_repeats(spark, sf001):
    docs = corpus_pipeline.jobs.read(spark, sf001, "documents").where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = corpus_pipeline.materialize(docs)
    once = corpus_pipeline.one_of_each_group(spark, docs, sf001)
    assert "row_number" not in once._jdf.queryExecution().toString()
    twice = corpus_pipeline.one_of_each_group(spark, docs.union(docs), sf001)
    assert sorted(r.doc_id for r in twice.collect()) == sorted(r.doc_id for r in once.collect())


def test_only_texts_that_may_be_copies_are_moved(spark, sf001):
    docs = corpus_pipeline.materialize(corpus_pipeline.jobs.read(spark, sf001, "documents").where("doc_id is not null")
                                       .dropDuplicates(["doc_id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        plan = corpus_pipeline.one_of_each_group(spark, docs, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    in_place, moved = plan.split("LeftAnti", 1)
    assert "FileScan parquet" in in_place and in_place.count("SortMergeJoin") == 1 and "text#" in moved
