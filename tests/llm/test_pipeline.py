import os

import corpus_pipeline
from degreegrid.runtime import read_table


def test_stages_keep_the_columns_and_drop_what_they_should(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name


def test_empty_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
