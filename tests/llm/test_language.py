import random

from pyspark.sql import functions as F

from loanflow.llm.language import LanguageDictionaries
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, words
from tests.support import collect_by_key

# Two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["sch", "ör", "zig", "pf", "und"],
}


def generate_language_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def test_identifies_clear_texts_and_rejects_ambiguous_ones(spark):
    rng = random.Random(8)
    rows = [
        (n, generate_language_text(rng, "aa" if n % 2 else "bb", 100))
        for n in range(100, 160)
    ]
    lang_col = F.expr(
        "CASE WHEN doc_id BETWEEN 100 AND 159 THEN if(doc_id % 2 = 1, 'aa', 'bb') END"
    )
    model = LanguageDictionaries.fit(
        make_documents(spark, rows + EDGE_CASE_ROWS).withColumn("lang", lang_col)
    )
    texts = [
        generate_language_text(rng, "aa", 20).upper(),
        generate_language_text(rng, "aa", 5)
        + " "
        + generate_language_text(rng, "bb", 60),
        "qqq www xyxy vvv jjj",
        "12 345 -- 😀",
    ]
    predictions_df = model.identify(make_documents(spark, enumerate(texts)))
    assert collect_by_key(predictions_df, "doc_id", "best_lang", "language") == {
        0: ("aa", "aa"),
        1: ("bb", "bb"),
        2: ("aa", "und"),
        3: ("und", "und"),
    }
    edge_case_results = model.identify(make_documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(edge_case_results) == len(EDGE_CASE_ROWS) and all(
        0 <= row.margin <= 1 for row in edge_case_results
    )
    assert {row.doc_id for row in edge_case_results if row.best_lang == "und"} == {
        1,
        2,
        3,
        None,
    }


def test_long_text_is_classified_by_body_not_prefix(spark):
    rng = random.Random(9)
    lexicons = {language: words(rng, 3000) for language in ("aa", "bb")}
    model = LanguageDictionaries(
        {lang: " ".join(lexicon).encode() for lang, lexicon in lexicons.items()}
    )
    tokens = rng.choices(lexicons["aa"], k=90_000) + rng.choices(
        lexicons["bb"], k=400_000
    )
    prediction = model.identify(make_documents(spark, [(1, " ".join(tokens))])).first()
    assert (prediction.best_lang, prediction.language) == ("bb", "bb")


def test_language_is_undetermined_without_training_rows(spark):
    empty_df = make_documents(spark, []).withColumn("lang", F.lit("aa"))
    model = LanguageDictionaries.fit(empty_df)
    assert (
        model.identify(make_documents(spark, [(1, "words")])).first().language == "und"
    )
    assert model.identify(empty_df).isEmpty()


def test_save_and_load_preserve_dictionary_order(spark, tmp_path):
    contents = {"bb": "schör zig".encode(), "cc": b"\xff\x00", "aa": b"kalo mitu\x00"}
    LanguageDictionaries(contents).save(spark, str(tmp_path))
    loaded = LanguageDictionaries.load(spark, str(tmp_path))
    assert list(loaded.contents.items()) == list(contents.items())
