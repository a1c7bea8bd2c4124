import random

import corpus_pipeline
from pyspark.sql import functions as F

from layerflow.session import new_work_dir


EXTRA = ["position", "size", "_size", "_position", "row", "_row_id", "_text_id", "fp", "label", "copies"]


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of a few", "en", "ab"[i % 2], 0) for i in range(40)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.lit(name).alias(name) for name in EXTRA])
    benchmark = new_work_dir(spark, "columns-test")
    spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string").write.parquet(
        f"{benchmark}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, benchmark)
        assert docs.count() and all(r[name] == name for r in docs.collect() for name in EXTRA)
    assert corpus_pipeline.write_tokens(spark, docs, benchmark).count() == docs.count()


def test_stages_work_together(spark):
    """Invented documents: copies, toxic texts with a made-up term, and a leaked benchmark item."""
    rng = random.Random(8)

    def text(n):
        return " ".join("w%d" % rng.randrange(9000) for _ in range(n))

    item = text(30)
    docs = [(i, text(60), "en", "ab"[i % 2], 0) for i in range(300)]
    docs += [(1000 + i, docs[i][1], "en", "a", 0) for i in range(20)]
    docs += [(2000 + i, f"{text(20)} {item} {text(20)}", "en", "b", 0) for i in range(5)]
    docs += [(3000 + i, f"{text(30)} zorgle {text(30)}", "en", "b", 0) for i in range(80)]
    folder = new_work_dir(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d[0], 1, int("zorgle" in d[1])) for d in docs], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    table, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, folder)
        assert table.columns == [c.split()[0] for c in schema.split(", ")]
        seen.append({r.doc_id for r in table.collect()})
    clean, copies, leaks = set(range(300)), set(range(1000, 1020)), set(range(2000, 2005))
    assert seen == [clean | copies | leaks, clean | leaks, clean]
    result = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in result.collect()} <= clean and result.count() > 100
    mixed = corpus_pipeline.mix_sources(spark, table, folder).orderBy("position", "doc_id").collect()
    written = [r.doc_id for r in result.orderBy("start").collect()]
    assert written == [r.doc_id for r in mixed] != sorted(written)
