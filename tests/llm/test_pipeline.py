"""The corpus pipeline on documents made up for the test, with columns named like its own."""

from __future__ import annotations

import random

import corpus_pipeline
from hearth.llm.personal_data import pattern_spans

SYLLABLES = {"en": ["the", "ing", "and", "wh", "ou"], "fr": ["le", "eau", "ç", "é", "qui"]}


def text(seed: int, lang: str, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    rows = [(i, text(i, lang), lang, "web", 0, i / 7, "x", None) for i in range(60) for lang in [("en", "fr")[i % 2]]]
    item = text(999, "en", 30)
    copy, leak = (100, rows[3][1], *rows[3][2:]), (101, f"{text(500, 'en')} {item} {text(501, 'en')}", *rows[0][2:])
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, bits_per_byte int"
    spark.createDataFrame([*rows, copy, leak, (102, None, *rows[0][2:]), (103, "", *rows[0][2:])], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = set(map(tuple, docs.collect()))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").replace(" double", "").replace(" int", "").split(", ")
    assert kept["language"] == {*rows, copy, leak}
    assert kept["near_duplicates"] == {*rows, leak} and kept["decontamination"] == set(rows)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {tuple(r)[:-1] for r in result.collect()} <= set(rows) and result.columns[-1] == "shard"


def test_an_address_may_have_any_number_of_leading_zeros():
    assert pattern_spans("0" * 5000 + "1.2.3.004") == [("ip", 0, 5009)]
    assert pattern_spans("0" * 5000 + "256.2.3.4") == []
