import random

from claimflow.llm.language import UNKNOWN, held_out, identify_languages, learn_languages

WORDS = {
    "en": "the house of this and that which there would with have from where three",
    "de": "das haus und nicht auch eine wurde zwischen schon über straße können",
    "ru": "дом который это только между было также может",
}


def sentence(language, draw, n=40):
    return " ".join(draw.choices(WORDS[language].split(), k=n))


def test_languages_spans_and_odd_rows(spark, texts):
    draw = random.Random(1)
    rows = [(i, sentence(lang, draw), lang) for i, lang in enumerate(list(WORDS) * 30)]
    taught = spark.createDataFrame([*rows, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    model = learn_languages(taught.filter(~held_out(taught.doc_id)))
    assert model.languages == ("de", "en", "ru")
    kept = {r.doc_id: r.lang_pred for r in identify_languages(taught.filter(held_out(taught.doc_id)), model).collect()}
    assert all(kept[i] == lang for i, _, lang in rows if i in kept)

    mixed = sentence("en", draw) + ". " + sentence("de", draw) + " " + sentence("ru", draw, 60)
    odd = [(1, mixed), (2, None), (3, ""), (4, "123 -- ½ € —"), (5, "漢字"), (5, "漢字"), (6, sentence("de", draw) * 3000), (None, "the house")]
    found = identify_languages(texts(odd), model)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(odd)
    assert [s.lang for s in rows[1].spans] == ["en", "de", "ru"] and rows[1].lang_pred == "ru" and rows[1].score < 1
    data = mixed.encode()
    assert data[rows[1].spans[1].start : rows[1].spans[1].end].decode().split()[0] in WORDS["de"].split()
    assert all((rows[i].lang_pred, rows[i].score) == (UNKNOWN, 0) for i in (2, 3, 4))
    assert rows[5].lang_pred in model.languages and rows[6].lang_pred == "de" and rows[None].lang_pred == "en"
    assert identify_languages(texts(odd[:0]), model).count() == 0


def test_without_labels_nothing_is_known(spark, texts):
    model = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in identify_languages(texts([(1, "abc")]), model).collect()] == [UNKNOWN]
