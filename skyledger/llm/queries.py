"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    forall,
    length,
    lower,
    lpad,
    transform,
)

from skyledger.llm import recipe
from skyledger.llm.main_text import main_text
from skyledger.llm.neighbours import top_k_by_inner_product
from skyledger.llm.perspectives import rotate_perspectives
from skyledger.llm.simhash import find_near_duplicate_groups
from skyledger.llm.surrogates import replace_personal_data
from skyledger.llm.tables import read_table
from skyledger.llm.warc import read_archives
from skyledger.llm.warc_writer import extract_page_id, write_archives
from skyledger.plans.reuse import create_scratch_dir


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as one training transcript per participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, recipe.get_surrogate_key(spark))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth embedding."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    quantised = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite)
    vectors = vectors.withColumn("embedding", quantised)
    neighbours = top_k_by_inner_product(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, exclude_own_id=True
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.pack(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = create_scratch_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages), marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    prediction = recipe.train_language_identifier(docs.filter(~is_held_out)).identify(
        "text"
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words and full copies each document contributes to the source mix."""
    decisions = recipe.plan_source_mix(
        read_table(spark, data_dir, "documents")
    ).decisions()
    sampled_words = (col("copies") * col("size")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
