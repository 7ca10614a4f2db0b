import string

import numpy as np
import pytest

from gridtally.llm import queries
from gridtally.llm.language_id import MAX_LANGUAGES, fit_filters, identify_languages
from gridtally.sources.tables import Tables
from tests.llm.corpora import assert_preserves_rows, make_documents, generate_text
from tests.support import assert_same_rows, make_df, table_folder

LABELLED_SCHEMA = "text string, lang string"


def test_supports_more_languages_than_bits_per_mask(spark):
    syllables_by_lang = {
        consonant: " ".join(consonant + vowel for vowel in "aeiou")
        for consonant in "bcdfghklmnжλ"
    }
    train_df, test_df = (
        make_df(
            spark,
            LABELLED_SCHEMA,
            [
                (generate_text(n_words, n_words, syllables), lang)
                for lang, syllables in syllables_by_lang.items()
            ],
        )
        for n_words in (3000, 8)
    )
    filters = fit_filters(train_df)
    assert len(filters.masks) == 2
    predictions = identify_languages(
        test_df.selectExpr("upper(text) as text", "lang"), filters
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in predictions)


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    letters = " ".join(string.ascii_lowercase[:13])
    train_rows = [
        (generate_text(0, 1500, letters), "rich"),
        (generate_text(0, 500, "no pu"), "plain"),
    ]
    filters = fit_filters(make_df(spark, LABELLED_SCHEMA, train_rows), slot_bits=12)
    assert filters.false_positives[filters.languages.index("rich")] > 0.4

    unseen_text = generate_text(1, 900, " ".join(string.ascii_lowercase[16:]))
    docs = make_documents(spark, [f"{generate_text(2, 150, 'no pu')} {unseen_text}"])
    (row,) = identify_languages(docs, filters).collect()
    assert (row.lang_pred, row.score) == ("plain", pytest.approx(0.22, abs=0.03))


def test_handles_edge_case_rows(odd):
    result = identify_languages(odd, fit_filters(odd)).collect()
    assert_preserves_rows(result, "lang_pred", "score")
    for row in result:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ((row.lang or "aa") if has_letters else "und")
        assert 0 <= row.score <= has_letters


def test_unmatched_text_falls_back_to_majority_language(spark):
    filters = fit_filters(
        make_df(spark, LABELLED_SCHEMA, [("abc", "a"), ("defg hij", "b"), ("x", "c")])
    )
    predictions = identify_languages(
        make_documents(spark, ["q", "字字"]), filters
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("b", 0)] * 2


def test_handles_empty_input(odd, empty):
    filters = fit_filters(empty)
    assert identify_languages(empty, filters).collect() == []
    assert {row.lang_pred for row in identify_languages(odd, filters).collect()} == {
        "und"
    }


def test_rejects_too_many_distinct_languages(spark):
    rows = [("some text", str(number)) for number in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        fit_filters(make_df(spark, LABELLED_SCHEMA, rows))


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    folder = table_folder("sf0.01")
    predictions_df = queries.document_languages(spark, folder)
    labelled_df = predictions_df.join(Tables(spark, folder)["documents"], "doc_id")
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in labelled_df.filter("held_out").collect()
            ]
        )
        > 0.98
    )

    masked_df = labelled_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) as lang"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions_df)
