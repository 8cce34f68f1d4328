"""Test the quality classifier on held-out documents."""

import numpy as np
from pyspark.sql.functions import avg, expr

from feederlake.llm import queries
from feederlake.llm.quality import TrainingConfig, score_documents, train_classifier
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

FAST_TRAINING_CONFIG = TrainingConfig(steps=3000, bucket_bits=14)


def sample(seed):
    """Return a (text, label) pair: clean prose (1) or deliberately corrupted text (0)."""
    words = generate_text(seed, 40 + seed % 50).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(w.upper() + "!!" for w in words),
        " ".join(w for w in words[:8] for _ in range(7)),
    ]
    return (" ".join(words), 1) if seed % 2 else (corrupted_texts[seed % 3], 0)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_classifier_is_accurate_on_held_out_documents(spark, folder):
    scored_df = queries.quality_scores(spark, folder).filter("held_out")
    by_label = scored_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).groupBy("quality")
    accuracy = dict(by_label.agg(avg(expr("int(predicted = quality)"))).collect())
    assert accuracy[1] > 0.97 and accuracy[0] > 0.9


def test_tolerates_invalid_labels_and_scores_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [(n, sample(n)[0]) for n in range(200)] + EDGE_CASE_ROWS
    )
    label_rows = [(n, sample(n)[1]) for n in range(120)] + [
        (900, 0),
        (904, 1),
        (904, 1),
        (None, 0),
        (1, None),
        (3, 7),
        (5000, 1),
    ]
    scored = score_documents(
        docs_df,
        train_classifier(docs_df, labels(spark, label_rows), FAST_TRAINING_CONFIG),
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 200 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [round(scores[n]) for n in range(120, 200)] == [
        sample(n)[1] for n in range(120, 200)
    ]
    assert scores[900] == scores[901] == scores[902]


def test_training_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = [(n, sample(n)[0]) for n in range(60)]
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    config = TrainingConfig(max_rows=30, max_bytes=6000, steps=200, bucket_bits=10)
    baseline_model, reordered_model = (
        train_classifier(make_documents_df(spark, r, n), labels_df, config)
        for r, n in ((rows, 1), (rows[::-1], 4))
    )
    assert np.array_equal(baseline_model.embeddings, reordered_model.embeddings)


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df = make_documents_df(spark, [sample(n)[0] for n in range(40)])
    held_out_df = docs_df.filter("crc32(string(doc_id)) % 5 = 0").selectExpr(
        "doc_id", "int(doc_id % 2) AS quality"
    )
    scored_df = score_documents(
        docs_df, queries.train_quality_classifier(docs_df, held_out_df)
    )
    assert {row.score for row in scored_df.collect()} == {0.5}
