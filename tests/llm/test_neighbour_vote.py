import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm import queries
from gridtally.llm.neighbour_vote import classify, fit_knn, term_weights
from gridtally.sources.tables import Tables
from tests.llm.corpora import assert_preserves_rows, make_documents, generate_text
from tests.support import assert_same_rows, make_df, table_folder

LABELS_SCHEMA = "doc_id long, label int"


def test_scores_match_brute_force_weighted_knn(spark):
    texts = [
        generate_text(seed, 40).replace(" ", "! ", seed % 30) for seed in range(300)
    ]
    docs = make_documents(spark, texts)
    labels = [(doc_id, int(doc_id % 30 < 15)) for doc_id in range(200)]
    model = fit_knn(
        docs, make_df(spark, LABELS_SCHEMA, labels), sample_rows=90, dimensions=12
    )
    assert model.vectors.shape == (90, 12)
    for row in classify(docs.coalesce(1), model, voters=5).collect():
        (latent,) = term_weights(pa.array([row.text])) @ model.projection
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        top_k = np.argsort(-similarities)[:5]
        assert row.score == pytest.approx(
            np.average(model.labels[top_k], 0, similarities[top_k])
        )
        assert row.predicted == (row.score >= 0.5)


def test_includes_ties_with_kth_neighbour(spark):
    docs = make_documents(spark, [generate_text(0, 30)] * 4)
    model = fit_knn(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert {row.score for row in classify(docs, model, voters=1).collect()} == {0.25}


def test_handles_edge_case_rows(spark, odd):
    labels = [
        (1, 0),
        (5, 1),
        (5, 1),
        (6, 1),
        (8, 0),
        (8, 1),
        (9, None),
        (None, 0),
        (77, 0),
    ]
    model = fit_knn(odd, make_df(spark, LABELS_SCHEMA, labels))
    assert list(model.labels) == [0, 1, 1, 0.5]
    result = classify(odd, model).collect()
    assert_preserves_rows(result, "score", "predicted")
    assert all(0 <= row.score <= 1 for row in result)
    assert {row.score for row in result if not row.text} == {0.625}


def test_handles_empty_documents_and_labels(spark, odd, empty):
    model = fit_knn(empty, make_df(spark, LABELS_SCHEMA, []))
    assert classify(empty, model).collect() == []
    assert {(row.score, row.predicted) for row in classify(odd, model).collect()} == {
        (0.5, 1)
    }


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    tables = Tables(spark, table_folder("sf0.01"))
    scores_df = queries.quality_scores(spark, table_folder("sf0.01"))
    labelled_df = scores_df.join(tables["labels"], "doc_id")
    held_out_rows = labelled_df.filter("held_out").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            > 0.9
        )

    flipped_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) as quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    tables["documents"].select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)
