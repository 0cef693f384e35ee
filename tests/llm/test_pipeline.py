"""The whole pipeline on a small table of made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_junk_and_copies_and_pack_the_rest(spark, documents, scratch_dir):
    rng = random.Random(8)

    def text():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.choice([2, 3, 4, 6, 8]))) for _ in range(80))

    clean = [text() for _ in range(40)]
    rows = [*enumerate(clean), (50, clean[0]), (51, clean[1] + " more"), (52, None), (53, text().replace(" ", " | ")),
            (0, clean[0])]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(40))
    assert packed.where("start = 0").count() == 40
