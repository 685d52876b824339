"""The passages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from reportcut.llm import language

FOREIGN = {
    "pl": "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć zachód słońca. Było już chłodno, więc wróciliśmy do domu wcześniej, niż planowaliśmy, i zrobiliśmy herbatę z miodem.",
    "hu": "Tegnap este a barátaimmal lementünk a folyóhoz, hogy megnézzük a naplementét. Már hűvös volt, ezért korábban mentünk haza, mint terveztük, és mézes teát főztünk magunknak.",
    "fi": "Eilen illalla menimme ystävien kanssa joelle katsomaan auringonlaskua. Oli jo viileää, joten palasimme kotiin aikaisemmin kuin olimme suunnitelleet ja keitimme teetä hunajan kanssa.",
    "sv": "I går kväll gick vi med några vänner ner till ån för att se solnedgången. Det var redan kyligt, så vi gick hem tidigare än vi hade tänkt och kokade te med honung åt oss alla.",
}


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").where("lang is not null")


def test_one_wrong_label_lets_no_foreign_texts_in(spark, labelled):
    wrong = spark.range(40).select(F.concat(F.lit(FOREIGN["fi"] * 20), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    measured = F.pmod(F.xxhash64("text", F.lit("measure")), F.lit(4)) == 0
    model = language.fit(labelled.unionByName(wrong.where(measured).limit(1)))
    short = spark.createDataFrame(list(FOREIGN.items()), "lang string, text string")
    assert {r.lang for r in language.identify(short, model).where("lang_rejected").collect()} == set(FOREIGN)
    own = language.identify(labelled.where(F.col("text").rlike("[a-z]")), model)
    assert own.where("lang_rejected").count() <= 0.01 * own.count()


def test_rare_languages_are_learnt(spark, labelled):
    rare = spark.createDataFrame([(lang, text * 5) for lang, text in FOREIGN.items()], "lang string, text string")
    model = language.fit(labelled.unionByName(rare))
    assert set(FOREIGN) <= set(model.languages)
    assert {r.lang: r.lang_pred for r in language.identify(rare, model).collect()} == {lang: lang for lang in FOREIGN}


def test_odd_texts(spark, labelled):
    model = language.fit(labelled)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("123 !?", 3)], "text string, lang long")
    assert [tuple(r)[1:] for r in language.identify(odd, model, keep_text=False).collect()] == [("und", 0.0, True)] * 3
    assert language.identify(odd, language.fit(labelled.where("false"))).where("lang_rejected").count() == 3
