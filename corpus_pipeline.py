"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skyledger.llm import recipe
from skyledger.llm.language import filter_by_language_score
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.surrogates import replace_personal_data
from skyledger.llm.tables import read_table
from skyledger.plans.reuse import create_scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentifiable documents.

    This drops null text, text with no letters and text that matches no trained language.
    Existing labels, including nulls, are unchanged.
    """
    recipe.set_default_arrow_batch_size(spark)
    return filter_by_language_score(
        docs.select(DOCUMENT_COLUMNS), recipe.train_language_identifier(docs)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates; blank texts form one group."""
    recipe.set_default_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )


def replace_private_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped; rows without PII are unchanged."""
    masked_df = replace_personal_data(
        docs.select(DOCUMENT_COLUMNS), recipe.get_surrogate_key(spark)
    )
    n_chars = when(col("n_mentions") > 0, length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, reaches its target word share.

    A document sampled twice produces two identical rows.
    """
    return recipe.plan_source_mix(docs).apply(docs.select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences; treat null text as empty."""
    recipe.set_default_arrow_batch_size(spark)
    return recipe.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_duplicates),
    ("pii_surrogates", replace_private_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
