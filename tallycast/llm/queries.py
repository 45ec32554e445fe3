"""Queries that run the corpus operators on a data directory's tables with production settings."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_replace, sha2, trim

from tallycast.llm import bpe, language, packing, pivot_index, toxicity
from tallycast.llm.frames import DOC_ID, TEXT, sanitize_text
from tallycast.llm.near_duplicates import cluster_near_duplicates
from tallycast.llm.repeats import remove_duplicate_spans
from tallycast.llm.templates import extract_main_text
from tallycast.llm.vocabulary import Vocabulary
from tallycast.runtime import scratch_scope

# DuckDB reference SQL used to validate the results of two of the queries.
REPEATED_PASSAGES_SQL = (
    files(__package__) / "sql" / "repeated_passages.sql"
).read_text("utf-8")
NEAREST_VECTORS_SQL = (files(__package__) / "sql" / "nearest_vectors.sql").read_text(
    "utf-8"
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word spans, and hash the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)
    )
    remaining_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        DOC_ID, "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", pivot_index.quantize("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return pivot_index.search(pivot_index.build_index(vectors), queries, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col(DOC_ID).cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.fit_language_model(documents.filter(~col("held_out")))
    predictions = language.identify_languages(documents, model)
    return predictions.select(DOC_ID, "held_out", "lang_pred", "score")


def build_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a clean/mild/severe toxicity model on the labelled documents in ``data_dir``."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    with scratch_scope(spark):
        return toxicity.fit_severity_model(
            toxicity.build_graded_examples(documents, labels)
        )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2), grade and toxicity flag."""
    documents = read_table(spark, data_dir, "documents")
    predictions = toxicity.predict_severity(
        documents, build_severity_model(spark, data_dir)
    )
    return predictions.select(DOC_ID, "expected_severity", toxicity.GRADE, "toxic")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id (its minimum document id) and size."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in 1,024-token training sequences."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return packing.pack(chunks.drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", TEXT, length(TEXT).cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    ).select(DOC_ID, "n_tokens", "ids_sha256", sha2(TEXT, 256).alias("decoded_sha256"))
