"""Tests for the pipeline on a synthetic corpus, and for all queries on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallycast.llm import queries
from tallycast.llm.frames import stage
from tallycast.runtime import small_frame
from tests.llm import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = corpus.prose(60, 500)
CLEAN = {n: corpus.prose(120, n) for n in range(60)} | {60: corpus.prose(50_000, 60)}
TOXIC = {n: f"{corpus.prose(90, n)} grunx, grunx and grunx" for n in range(100, 130)}
NON_ALPHABETIC = {200: None, 201: "", 202: "12 345"}
DUPLICATES = {
    300: CLEAN[1],
    301: CLEAN[2].replace(" ", "\n"),
    302: f"{CLEAN[3]} and more",
}
SHARED_PASSAGE_DOCS = {n: f"{corpus.prose(80, n)} {n} {PASSAGE}" for n in (400, 401)}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    texts = CLEAN | TOXIC | NON_ALPHABETIC | DUPLICATES | SHARED_PASSAGE_DOCS
    rows = [
        (n, t, "en" if n % 9 else None, None, len(t or "")) for n, t in texts.items()
    ]
    documents = corpus.with_conflicting_columns(
        small_frame(spark, [*rows, rows[5]], SCHEMA), "score"
    )
    documents.write.parquet(str(data_dir / "documents.parquet"))
    labelled_ids = [*range(40), *range(100, 120)]
    labels = pa.table(
        {
            "doc_id": [*labelled_ids, 41],
            "toxic": [*(n // 100 for n in labelled_ids), None],
        }
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, planted_dir, ids_of):
    docs = queries.read_table(spark, planted_dir, "documents")
    without_passage = {
        n: text.removesuffix(PASSAGE) for n, text in SHARED_PASSAGE_DOCS.items()
    }
    expected_by_stage = [
        CLEAN | NON_ALPHABETIC | DUPLICATES | SHARED_PASSAGE_DOCS,
        CLEAN | DUPLICATES | SHARED_PASSAGE_DOCS,
        CLEAN | SHARED_PASSAGE_DOCS,
        CLEAN | without_passage,
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, transform), expected in zip(filters, expected_by_stage, strict=True):
        input_df = docs
        docs = stage(transform(spark, docs, planted_dir))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes, name
        assert {row.doc_id: row.text for row in rows} == expected, name
        corpus.assert_extra_columns_preserved(rows)
    assert len(rows) == len(expected) and all(
        row.n_chars == len(row.text) for row in rows
    )

    pieces = sorted(pack(spark, docs, planted_dir).collect())
    tokens = [
        token for _, text in sorted(expected.items()) for token in [*ids_of(text), 2]
    ]
    assert [token for piece in pieces for token in piece.ids] == tokens


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.nearest_vectors,
        queries.document_languages,
        queries.toxicity_grades,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.page_texts,
        queries.token_round_trip,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
