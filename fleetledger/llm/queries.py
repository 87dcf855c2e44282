"""Queries that run each corpus operator with production parameters on the tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm import bpe
from fleetledger.llm.documents import text_or_empty
from fleetledger.llm.line_dedup import dedup_lines
from fleetledger.llm.mixing import Mixture, measure, mix_sources
from fleetledger.llm.near_duplicates import assign_near_duplicate_classes
from fleetledger.llm.pii import BASIC_PII_TYPES, detect_pii
from fleetledger.llm.quality import evaluate_quality
from fleetledger.llm.search import quantize, top_k_search
from fleetledger.llm.sharding import ShardMap, record_size, with_positions
from fleetledger.llm.token_counts import PieceVocabulary, count_tokens
from fleetledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetledger.session import new_work_folder
from fleetledger.sources.lake import Lake

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
SOURCE_WEIGHTS = (5, 2, 1)
BOILERPLATE_DOCUMENTS = 10
TOXIC_SCORE = 0.7


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).read("documents")


def _tokenizer_path(filename: str) -> str:
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {filename}"
        )
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], filename)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labelled documents, holding out a third as the test set."""
    return fit_toxicity(
        _read_documents(spark, folder),
        Lake(spark, folder).read("labels").filter(~_is_held_out()),
    )


def byte_vocabulary(tokenizer: str | None = None) -> bpe.ByteVocabulary:
    """Load the byte-level BPE vocabulary from the ``tokenizer`` file, defaulting to the one with 50,000 merges."""
    return bpe.ByteVocabulary(tokenizer or _tokenizer_path("byte_bpe_50k.json"))


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture, assigning weights 5, 2, 1 round-robin to the sorted sources (nulls last)."""
    sizes = measure(docs)
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        SOURCE_WEIGHTS
    )
    return mix_sources(
        sizes,
        sizes.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(SOURCE_WEIGHTS))[index]),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mixture samples per document, with its source's size and target."""
    return standard_mixture(_read_documents(spark, folder)).taken()


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a hash of those spans, and all of its PII spans."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return detect_pii(_read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASIC_PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*BASIC_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        _read_documents(spark, folder).select("doc_id", "text"),
        toxicity_model(spark, folder),
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = dedup_lines(
        _read_documents(spark, folder), BOILERPLATE_DOCUMENTS, keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    vocabulary = byte_vocabulary(tokenizer)
    encoded = bpe.encode(
        _read_documents(spark, folder).select("doc_id", "text"), vocabulary
    ).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by the smallest id in the class."""
    return assign_near_duplicate_classes(_read_documents(spark, folder)).select(
        "doc_id", "class_id"
    )


def shard_assignment(
    spark: SparkSession, folder: str, shards: int = 40, out: str | None = None
) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, balancing shards by bytes. Write the shard map under ``out``."""
    docs = _read_documents(spark, folder)
    shard_map = ShardMap(spark, f"{out or new_work_folder(spark, 'shards')}/shard_map")
    version = shard_map.rebalance(docs, shards)
    records = docs.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return with_positions(shard_map.assign(records, version)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = (
        Lake(spark, folder)
        .read("embeddings")
        .select("vec_id", quantize(F.col("embedding")).alias("vector"))
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, exclude_self=True
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using ``source`` as the host column."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(_read_documents(spark, folder))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_boilerplate_words",
        "depleted",
    )


def token_lengths(
    spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 4096
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds context length ``limit``."""
    vocabulary = PieceVocabulary(tokenizer or _tokenizer_path("piece_bpe_32k.model"))
    token_counts = count_tokens(
        _read_documents(spark, folder).select("doc_id", "text"), vocabulary
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return token_counts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
