"""Tests for signal precedence and fallback in language identification. Pages are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from billweave.llm.addresses import domain_of, host_of, suffix_of
from billweave.llm.language_id import identify_languages, train_text_model
from billweave.llm.queries import is_test_split, read_corpus_table
from tests.llm.corpus import collect_by_id, documents, generate_words, text

LETTERS = {"de": "kßüzwhgsch", "en": "thingswoyd", "fr": "éauxçoièqu"}
PAGES_SCHEMA = "page_id long, url string, html string"


def sample(lang, count=40):
    return text(generate_words(count, 99, LETTERS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    texts = [text(generate_words(3000, 1, letters)) for letters in LETTERS.values()]
    return train_text_model(
        documents(spark, [*texts, None, "x"], lang=[*LETTERS, "en", None])
    )


@pytest.fixture(scope="module")
def judged(spark, model):
    hidden_html = f"<script>{sample('en', 500)}</script><!-- {sample('en', 500)} -->"
    rows = [
        *[(100 + i, "https://www.journal.org/a", sample("fr")) for i in range(30)],
        *[(200 + i, "https://news.other.org/a", sample("en")) for i in range(60)],
        *[(300 + i, "https://blatt.example.net/", sample("de")) for i in range(20)],
        (
            1,
            "https://a.example.de/",
            f'<html lang="de">{hidden_html}<p>{sample("fr")}</p>',
        ),
        (2, "https://b.example.com/", "<HTML class=x LANG='de-AT'><p>1234</p>"),
        (3, "https://c.beispiel.at/", ""),
        (4, "HTTP://user@WWW.Journal.org.:8080/b", None),
        (5, "https://new.journal.org/", '<html lang="tlh">'),
        (6, None, None),
        (7, "not an address", "<nav>" * 3 + "<" * 100_000),
        (8, None, '<meta content="fr" http-equiv="Content-Language">'),
        (9, "https://long.example.com/", sample("de") * 8000),
        *[(None, "https://twice.example.com/", sample("en"))] * 2,
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["text", "host", "lang", "votes"], lit(0))
    )
    predictions = identify_languages(pages_df, model).collect()
    assert len(predictions) == len(rows)
    return {row.page_id: row for row in predictions}


def test_visible_text_overrides_declared_language_and_domain_suffix(judged):
    assert (judged[1].declared_lang, judged[1].text_lang, judged[1].lang) == (
        "de",
        "fr",
        "fr",
    )


def test_falls_back_to_declared_language_without_text(judged):
    assert (judged[2].text_lang, judged[2].lang, judged[8].lang) == (None, "de", "fr")


def test_falls_back_to_domain_suffix_without_text_or_declared_language(judged):
    assert judged[3].lang == "de"


def test_host_outweighs_domain_and_both_outweigh_suffix(judged):
    assert (judged[4].host, judged[4].lang, judged[5].lang) == (
        "www.journal.org",
        "fr",
        "fr",
    )
    assert 0.5 < judged[5].probability < judged[4].probability < 1


def test_falls_back_to_corpus_prior_without_signals(judged):
    assert (judged[6].lang, judged[6].probability) == ("en", pytest.approx(63 / 117))
    assert (judged[7].text_lang, judged[9].lang, judged[None].lang) == (
        None,
        "de",
        "en",
    )


def test_handles_empty_inputs(spark, model):
    assert (
        identify_languages(spark.createDataFrame([], PAGES_SCHEMA), model).count() == 0
    )
    untrained_model = train_text_model(documents(spark, [], lang=[]))
    page = identify_languages(
        spark.createDataFrame([(1, None, "x")], PAGES_SCHEMA), untrained_model
    ).first()
    assert (page.lang, page.probability) == (None, None)


def test_parses_host_domain_and_suffix_from_url(spark):
    expected = {
        "https://u:p@Shop.Example.co.uk:1/a?b=c.d": (
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "http://192.0.2.1/": ("192.0.2.1", "192.0.2.1", ""),
        "a.b.example.com": ("a.b.example.com", "example.com", "com"),
        "crawl7": ("crawl7", "crawl7", ""),
        None: ("", "", ""),
    }
    host = host_of(col("url"))
    urls_df = spark.createDataFrame([[url] for url in expected], "url string")
    rows = urls_df.select("url", host, domain_of(host), suffix_of(host)).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_held_out_accuracy_from_text_alone(spark, data_root):
    docs_df = read_corpus_table(spark, f"{data_root}/sf0.01", "documents")
    test_df = docs_df.filter(is_test_split())
    pages_df = test_df.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    trained_model = train_text_model(docs_df.filter(~is_test_split()))
    predictions = collect_by_id(identify_languages(pages_df, trained_model), "page_id")
    is_correct = [predictions[row.doc_id].lang == row.lang for row in test_df.collect()]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 100
