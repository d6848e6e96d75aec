"""The corpus pipeline stage by stage."""

import corpus_pipeline
from corpus_tables import corpus


def test_stages_keep_the_columns_and_reruns_agree(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, corpus).cache()
        assert after.columns == docs.columns and after.count() > 0
        docs = after
    one, two = (sorted(map(tuple, corpus_pipeline.run(spark, corpus).collect())) for _ in range(2))
    assert one == two and len(one) == docs.count()
