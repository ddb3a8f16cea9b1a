"""Language identification: held-out accuracy, mixtures and odd texts."""

import random

from pyspark.sql import functions as F

from panelcraft.llm import language


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = language.document_languages(spark, root)
    labels = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text")
    held = found.where("held_out").join(labels.where("lang is not null and text rlike '[a-z]{3}'"), "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_mixed_and_odd_texts(spark):
    english = "the weather is nice and the people of this town are happy with their work "
    german = "das wetter ist heute schön und die menschen der stadt sind mit ihrer arbeit zufrieden "
    rows = [(i, text * 3, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, table = model = language.fit(docs)
    assert langs == ["de", "en"]
    lang, share, found = language.identify(english * 3 + german, langs, table)
    assert lang == "en" and found == ["en", "de"] and 0.6 < share < 0.9
    assert language.identify(german, langs, table)[2] == ["de"]
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), (english,)], "text string")
    got = [r.l.lang_pred for r in odd.select(language.language("text", model).alias("l")).collect()]
    assert got == ["und", "und", "und", "en"]


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "7", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_known_languages(docs).collect()] == [1]
    assert language.keep_known_languages(docs.limit(0)).columns == docs.columns


def test_only_known_languages_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rng = random.Random(5)
    letters = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(40))
    # Made up for the test: random letters and languages that no document has.
    strange = [letters, "tämä on pitkä suomenkielinen lause jossa puhutaan säästä ja ihmisistä kaupungissa",
               "это длинное предложение на русском языке о погоде и людях", "今日は天気がいいですから人々は幸せです", "...", None]
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(strange)], "doc_id long, text string")
    kept = language.keep_known_languages(docs.unionByName(rows, allowMissingColumns=True)).select("doc_id")
    assert kept.where("doc_id < 0").count() == 0
    lost = docs.where(r"text rlike '\\p{L}'").join(kept, "doc_id", "left_anti")
    assert lost.count() == 0
