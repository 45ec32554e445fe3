"""Tests that compare BPE encoding and decoding with the tokenizers library run on full texts."""

import hashlib
import os
import pickle
import random
import struct
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import bpe, frames, queries
from tallycast.llm.vocabulary import Vocabulary
from tallycast.runtime import small_frame
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" \n" * 10,
    *"a7.é€©床🙂\0",
    "\U00031350",
    "the",
    "'s",
    "'",
    "<|endoftext|>",
]


def hash_token_ids(ids: list[int]) -> str:
    return hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), max_size=5
    )
)
def test_encoding_distinct_words_matches_full_text_encoding(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode_texts(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("broadcast_words", [0, 50, bpe.MAX_BROADCAST_WORDS])
def test_token_ids_are_independent_of_broadcast_size(
    spark, vocabulary, ids_of, broadcast_words
):
    rng = random.Random(broadcast_words)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(150)]
    rows = corpus.with_edge_case_rows(
        [corpus.prose(25_000, 1), "z" * 20_000, " " * 999, *random_texts]
    )
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "ids", "word"
    )
    encoded_df = bpe.encode(documents_df, vocabulary, broadcast_words)
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert_same_rows(
        rows_of(encoded_df),
        [(doc_id, ids, len(ids), hash_token_ids(ids)) for doc_id, ids in expected],
    )
    decoded_df = bpe.decode(encoded_df.select("doc_id", "ids"), vocabulary)
    assert_same_rows(
        rows_of(decoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    id_sequences = [list(range(50_257)), [], [99_999, 50_256]]
    id_sequences += [rng.choices(range(256), k=9) for _ in range(300)]
    rows = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    rows += [(None, ""), ([None, 64], "a")]
    df = small_frame(spark, rows, "ids array<int>, want string")
    actual = bpe.decode(
        corpus.with_conflicting_columns(df, "text", "id"), vocabulary
    ).collect()
    assert len(actual) == len(rows) and all(row.text == row.want for row in actual)
    corpus.assert_extra_columns_preserved(actual)


def test_splitter_is_serialized_without_tokenizer(vocabulary):
    serialized = pickle.dumps(vocabulary.splitter())
    words, offsets = pickle.loads(serialized).split(
        pa.array(["a b <|endoftext|>", "", "b\na"])
    )
    assert len(serialized) < 1_000 and offsets.tolist() == [0, 2, 2, 4]
    assert words.to_pylist() == [b"a", b" b <|endoftext|>", b"b", b"\na"]


def test_word_table_counts_and_encodes_without_scalar_udfs(
    spark, vocabulary, ids_of, capsys
):
    rows = [(doc_id, "one" + " two" * 300_000) for doc_id in range(4)]
    words_df = bpe.build_word_table(corpus.create_documents_df(spark, rows), vocabulary)
    words_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    expected = [(b"one", 4, ids_of("one")), (b" two", 1_200_000, ids_of(" two"))]
    assert sorted(map(tuple, words_df.collect())) == sorted(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_token_round_trip_query_is_lossless(spark, corpus_dir, table_of, ids_of):
    expected = []
    for row in table_of("documents"):
        ids = ids_of(row["text"])
        text_hash = hashlib.sha256(row["text"].encode()).hexdigest()
        expected.append((row["doc_id"], len(ids), hash_token_ids(ids), text_hash))
    assert_same_rows(rows_of(queries.token_round_trip(spark, corpus_dir)), expected)


def test_releases_memory_after_task_drops_last_batch():
    retained_batches = []

    def task(batches):
        for batch in batches:
            retained_batches.append(batch)
            yield batch
        retained_batches.clear()

    retained_counts = []
    with patch.object(
        bpe, "_release_memory", lambda: retained_counts.append(len(retained_batches))
    ):
        assert list(bpe._with_memory_release(task)(iter("ab"))) == ["a", "b"]
    assert retained_counts == [0, 1, 0]


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        texts_df = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 2000) AS text")
        return max(
            size
            for (size,) in texts_df.mapInArrow(
                measure_batch_sizes, "size long"
            ).collect()
        )

    with frames.limit_arrow_batch_bytes(spark, 100_000):
        assert get_max_batch_bytes() < 120_000
    assert get_max_batch_bytes() > 4_000_000
