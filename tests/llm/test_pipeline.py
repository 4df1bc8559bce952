"""The corpus pipeline on the smallest tables: stages only remove rows until the last one packs them."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_part_of_its_input(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    total = before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, small_dir))
        assert kept.schema.names == docs.schema.names, name
        assert 0 < kept.count() <= before and kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs, before = kept, kept.count()
    assert total / 4 < before < total
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_tables_pass_every_stage(spark, small_dir):
    """Nulls, repeated rows and columns named like the stages' own; and tables without rows."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    nulls = docs.limit(3).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema))
    odd = docs.unionByName(docs.filter("doc_id % 3 = 0")).unionByName(nulls)
    for name in ("_rows", "_kept_id", "_rate", "_score", "_evidence", "_text", "_g0", "_l0", "_document", "document", "copies", "kept", "token"):
        odd = odd.withColumn(name, F.lit("own"))
    for rows in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.materialize(stage(spark, rows, small_dir))
            assert kept.columns == odd.columns and kept.count() <= rows.count(), name
            assert kept.filter("_rate <> 'own' or copies <> 'own'").isEmpty()
            rows = kept
        corpus_pipeline.STAGES[-1][1](spark, rows, small_dir).count()
