"""Operator settings shared by the predefined jobs and the corpus pipeline."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from skyledger.llm.language import LanguageModel, fit_language_model
from skyledger.llm.mixing import MixPlan, cyclic_weights, plan_mix
from skyledger.llm.packing import pack_pieces
from skyledger.llm.piece_lattice import Vocabulary
from skyledger.llm.texts import vocabulary_path
from skyledger.llm.tokens import tokenize_into_pieces

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.skyledger.surrogates.secret"
_INSECURE_DEFAULT_KEY = "a key that everybody knows"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

# Spark sends Python workers up to 64 MB of text per batch, and holds several copies off-heap.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured."""
    spark.conf.set(
        _ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, str(BATCH_BYTES))
    )


def train_language_identifier(labelled_docs: DataFrame) -> LanguageModel:
    return fit_language_model(
        labelled_docs, Vocabulary.from_rank_file(vocabulary_path(LANGUAGE_VOCABULARY))
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured key, or warn and use a public default open to dictionary attacks."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set; using a public key", stacklevel=2
        )
    return key or _INSECURE_DEFAULT_KEY


def plan_source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS)


def pack(docs: DataFrame) -> DataFrame:
    """Build the packing manifest: each piece's position, with a checksum instead of token ids."""
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )
