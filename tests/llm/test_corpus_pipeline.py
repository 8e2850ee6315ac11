"""The stages of the corpus pipeline on a few made-up rows with nulls, repeats and odd columns."""

import numpy as np

import corpus_pipeline as pipeline

RNG = np.random.default_rng(3)


def prose(words, vocabulary="storm gauge wind rain mast seven calm north the of and river bank".split()):
    return " ".join(RNG.choice(vocabulary, words))


def test_stages_keep_columns_and_clean_documents(spark, tmp_root):
    leaked, clean = prose(30), prose(80)
    rows = [
        (1, clean, 1), (2, clean, 2), (2, clean, 2), (None, prose(70), 3), (None, None, 4), (3, "", 5),
        (4, prose(40) + " " + leaked + " " + prose(20), 6), (5, prose(60) + " token=abcdefgh", 7),
    ]
    # The pipeline names rows by a column of its own, which must not disturb one of the same name.
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, row long, row_of_text string")
    benchmark = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_root}/benchmark.parquet")

    unique = pipeline.drop_near_duplicates(spark, docs, tmp_root)
    assert unique.columns == docs.columns and {r.row_of_text for r in unique.collect()} == {"own"}
    # Of the equal texts the smallest id stays, of the texts without words the one that has an id.
    assert sorted(r.row for r in unique.collect()) == [1, 3, 5, 6, 7]
    assert sorted(r.row for r in pipeline.drop_benchmark_leaks(spark, docs, tmp_root).collect()) == [1, 2, 2, 3, 4, 5, 7]
    masked = pipeline.mask_secrets(spark, docs, tmp_root)
    assert masked.columns == docs.columns and masked.where("row = 7").first().text.endswith(" [assign]")
    assert pipeline.encode(spark, docs, tmp_root).count() == len(rows)


def test_whole_run_drops_masks_and_encodes(spark, tmp_root):
    good = [prose(120) + "." for _ in range(60)]
    poor = ["".join(chr(RNG.integers(33, 126)) for _ in range(600)) for _ in range(60)]
    leaked = prose(40)
    texts = [*good, *poor, good[1], f"{prose(60)} {leaked} {prose(40)}", f"{prose(90)} token=abcdefgh"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_root}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_root}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    tokens = {r.doc_id: len(r.token_ids) for r in pipeline.run(spark, tmp_root).collect()}
    assert set(range(60)) <= set(tokens) and not set(tokens) & {*range(60, 120), 120, 121}
    assert 122 in tokens and min(tokens.values()) > 90

    docs.where("false").write.parquet(f"{tmp_root}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tmp_root}/{name}.parquet").where("false").write.parquet(f"{tmp_root}/none/{name}.parquet")
    assert pipeline.run(spark, f"{tmp_root}/none").count() == 0
