"""Language and toxicity models are right on documents they did not learn from."""

import random

import pytest

from dcpulse.llm import language, toxicity
from dcpulse.llm.folds import held_out

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ber", "est"], "cc": ["ção", "que", "los", "ñe"]}


def word(rng, lang):
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


@pytest.fixture(scope="module")
def prose(spark):
    """Made-up words in three languages; a tenth of the documents has an insult in one form or another."""
    rng, rows = random.Random(6), []
    for i in range(1200):
        lang = rng.choice(list(SYLLABLES))
        words, toxic = [word(rng, lang) for _ in range(rng.randint(4, 80))], int(rng.random() < 0.1)
        for _ in range(toxic * 2):
            words.insert(rng.randrange(len(words)), "vilgo" + word(rng, lang))
        rows.append((i, " ".join(words), lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_languages_of_held_out_documents(prose, documents, no_documents):
    model = language.train(prose.where(~held_out()))
    found = language.identify(prose.where(held_out()), model)
    assert found.where("lang = lang_pred and accepted").count() >= 0.98 * found.count()
    odd = language.identify(documents, model)
    assert odd.count() == documents.count() and odd.columns == [*documents.columns, "lang_pred", "score", "accepted"]
    silent = odd.where("text is null or not text rlike '\\\\p{L}'").select("lang_pred", "score", "accepted").distinct()
    assert silent.collect() == [("und", 0.0, False)]
    assert language.identify(no_documents, model).count() == 0
    untaught = language.identify(prose, language.train(no_documents))
    assert untaught.where("accepted or lang_pred <> 'und'").count() == 0


def test_numerals_are_no_letters():
    assert not any(map(language.has_letter, ["", "12 ½ ² Ⅳ ① _?", "٣"]))
    assert all(map(language.has_letter, ["½ a", "ß", "Ⅳ 字"]))


def test_toxic_held_out_documents_score_higher(prose, documents, no_documents):
    taught = prose.where(~held_out())
    model = toxicity.train(taught.drop("toxic"), prose.select("doc_id", "toxic"))
    curve = toxicity.calibrate(toxicity.toxic_ratio(taught, model).join(prose.select("doc_id", "toxic"), "doc_id"))
    found = toxicity.with_score(toxicity.toxic_ratio(prose.where(held_out()), model), *curve).join(prose, "doc_id").toPandas()
    toxic = found["toxic"] == 1
    assert found["predicted"][toxic].mean() >= 0.9 and found["predicted"][~toxic].mean() <= 0.02
    odd = toxicity.with_score(toxicity.toxic_ratio(documents, model), *curve)
    assert odd.count() == documents.count() and odd.where("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.toxic_ratio(no_documents, model).count() == 0


def test_nothing_to_learn_from(prose, no_documents):
    model = toxicity.train(no_documents, prose.select("doc_id", "toxic"))
    assert toxicity.toxic_ratio(prose, model).where("ratio <> 0").count() == 0
