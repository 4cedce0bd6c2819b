"""The corpus pipeline over tables with odd rows and over an empty one."""

import corpus_pipeline
from codetrawl.llm import jobs
from codetrawl.llm.tables import keep, read_table


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = columns = read_table(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = keep(stage(spark, docs, odd))
        assert docs.schema.simpleString() == columns.schema.simpleString(), name
        assert 0 < docs.count() <= before * (2 if name == "source mix" else 1)


def test_all_texts_stay_when_no_document_is_rated_clean(spark, tmp_path):
    docs = spark.createDataFrame([(1, "fine words"), (2, "other words"), (3, " \n"), (4, None)], "doc_id long, text string")
    for name, rated in (("none", []), ("others", [(9, 1, 0)]), ("junk", [(1, 0, 0), (2, 1, 1)])):
        spark.createDataFrame(rated, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, f"{tmp_path}/{name}").collect()} == {1, 2}, name


def test_run_packs_what_is_left(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_stages_run_on_no_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_jobs_report_every_document_of_an_odd_table(spark, odd):
    n = read_table(spark, odd, "documents").count()
    for job in (jobs.document_shards, jobs.document_token_counts, jobs.source_mix, jobs.personal_data, jobs.document_grades):
        assert job(spark, odd).count() == n, job.__name__
    assert jobs.packed_documents(spark, odd).where("piece = 0").count() == n
    assert jobs.nearest_vectors(spark, odd).count() > 0
