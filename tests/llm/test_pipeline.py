"""Test the pipeline end to end on synthetic cases, and every corpus job on empty tables."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from feederlake.llm import queries
from feederlake.llm.winnowing import fingerprint_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def write_dataset(spark, path, rows, labels):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(
        f"{path}/embeddings.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("empty"), [], [])


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, tmp_path, library):
    # The low-quality text and the email address are synthetic.
    texts = {
        n: (
            generate_text(n, 200)
            if n % 4
            else generate_text(n, 200).upper().replace(" ", "!! ")
        )
        for n in range(80)
    }
    passage = generate_text("passage", 100)
    texts |= {
        100: texts[1],
        101: texts[2] + " more",
        104: f"{generate_text(104, 150)} ann@example.org",
    }
    texts |= {
        102: f"{generate_text(102, 150)}1{passage}",
        103: f"{generate_text(103, 150)}2{passage}",
    }
    folder = write_dataset(
        spark,
        tmp_path,
        [*texts.items(), *EDGE_CASE_ROWS],
        [(n, min(n % 4, 1)) for n in range(60)],
    )

    tokens_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, folder).sort("sequence_id", "offset").collect()
    ):
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    actual = {
        doc_id: library.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    expected = {n: texts[n] for n in range(80) if n % 4}
    expected |= {
        102: f"{generate_text(102, 150)}1",
        103: f"{generate_text(103, 150)}2",
        104: f"{generate_text(104, 150)} <EMAIL>",
    }
    assert {
        doc_id: text for doc_id, text in actual.items() if doc_id in texts
    } == expected
    assert actual[904] == generate_text("twice", 120)


def test_removes_shared_passages_over_fifty_words_even_below_byte_threshold(
    spark, empty_folder
):
    over_limit, at_limit, unshared = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("é", 51), ("f", 50), ("o", 51))
    )
    long_word = "w" * 400
    assert len(over_limit.encode()) < len(long_word)
    unchanged = [f"e {at_limit} f", f"g {at_limit} h", f"{unshared} i {unshared}", None]
    docs_df = make_documents_df(
        spark,
        [
            f"a {over_limit} b",
            f"c {over_limit} d{long_word}",
            f"j{long_word}k",
            *unchanged,
        ],
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, empty_folder)
    assert [row.text for row in result_df.sort("doc_id").collect()] == [
        "a  b",
        "c  d",
        "jk",
        *unchanged,
    ]


def test_stages_before_packing_preserve_document_schema(spark, empty_folder):
    docs_df = queries.read_table(spark, empty_folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, empty_folder)
        assert result_df.collect() == []
        assert name == "packing" or result_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize(
    "query",
    [
        queries.removed_repeats,
        queries.token_round_trips,
        queries.quality_scores,
        queries.personal_data,
        queries.packed_pieces,
        queries.near_duplicate_classes,
        queries.language_model_scores,
        queries.similar_embeddings,
        queries.secret_ownership,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_shared_passages_too_short_to_remove_are_counted(spark, tmp_path):
    short, at_limit, long, unshared = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("é", 51), ("f", 50), ("l", 150), ("o", 60))
    )
    texts = [
        f"a {short} b",
        f"c {short} d {short}",
        f"e {at_limit} g",
        f"h {at_limit} i",
    ]
    texts += [long, long, f"{unshared} j {unshared}", None]
    result_df = queries.removed_repeats(
        spark, write_dataset(spark, tmp_path, texts, [])
    )
    rows = result_df.sort("doc_id").collect()
    n_bytes = len(short.encode())
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert [row.n_shared for row in rows] == [
        n_bytes,
        2 * n_bytes,
        0,
        0,
        len(long),
        len(long),
        0,
        0,
    ]
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, len(long), len(long), 0, 0]
    assert rows[0].kept_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()


def test_span_reports_count_and_hash_basic_types(spark, tmp_path, capsys):
    # The email address, SSN and credential are synthetic.
    folder = write_dataset(
        spark, tmp_path, ["é a@b.example SSN 219-09-9999 token=" + "0a" * 12], []
    )
    pii_df = queries.personal_data(spark, folder)
    secrets_df = queries.secret_ownership(spark, folder)

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert pii_df.first()[:7] == (
        0,
        1,
        0,
        0,
        0,
        sha256_hex("email:2:13"),
        "email:2:13,ssn:18:29",
    )
    assert secrets_df.first()[:6] == (
        0,
        1,
        0,
        1,
        sha256_hex("assign:30:60,hex:36:60"),
        "assign:30:60,hex:36:60",
    )
    for native_df in (
        pii_df,
        secrets_df,
        fingerprint_documents(queries.read_table(spark, folder, "documents")),
    ):
        native_df.explain()
        assert not any(
            keyword in capsys.readouterr().out for keyword in ("Python", "Arrow")
        )
