"""Turn raw documents into packed training data: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage returns empty output for empty input and processes long texts without
truncation. Extra columns are never overwritten, regardless of their names, and packing ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.compression_bands import apply_quality_rules
from trailmill.llm.jaccard_join import drop_near_duplicates
from trailmill.llm.jobs import MIX_CONFIG, default_tokenizer
from trailmill.llm.mixing import mix_sources, explode_copies, with_size
from trailmill.llm.packing import pack_pieces
from trailmill.llm.secret_examples import generate_synthetic_findings
from trailmill.llm.secret_scan import scan_secrets, train_secret_forest
from trailmill.llm.tokenizing import tokenize_and_split
from trailmill.scaling.scratch import (
    leaving_no_tables,
    scratch_folder,
    materialize_to_parquet,
    write_and_read_back,
)
from trailmill.sources.folders import join_path, glob_escape


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Each text is evaluated independently, and values exactly at a threshold pass. Duplicate rows get the same outcome.
    """
    return (
        apply_quality_rules(_select_with_original_row(docs, "text"))
        .filter("kept")
        .select("original.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows sharing an id are deduplicated to one. Rows with a null id or no words never match and are retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Keep all rows; those without secrets are unchanged, even if null."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(
        _select_with_original_row(docs, "text", "source"), forest, path="source"
    )
    redacted_row = F.col("original").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("secrets") > 0, redacted_row).otherwise(
        F.col("original")
    )
    return scanned_df.select(output_row.alias("result")).select("result.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, preserving its id, so each source's word share approximates its weight.

    A null source is treated as a separate source, and rows with no words are dropped. Duplicate rows, and rows that
    tie in the sampling order, are selected or skipped together.
    """
    sized_df = with_size(_select_with_original_row(docs, "doc_id", "source", "text"))
    return explode_copies(mix_sources(sized_df, MIX_CONFIG)).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Every row is packed, so a document sampled twice is packed twice. A null text yields only the EOS token.
    Chunks of equal length are ordered by a hash of their id and start offset.
    """
    chunks_df = tokenize_and_split(docs, default_tokenizer(), window=2_048, end_id=1)
    return pack_pieces(chunks_df, window=2_048).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``.

    Each result is written to the shared folder and read again. Only the last of these tables remains.
    """
    docs = spark.read.parquet(glob_escape(join_path(sf_dir, "documents.parquet")))
    *upstream_stages, (final_name, final_stage) = STAGES
    output_dir = scratch_folder(spark, final_name)
    with leaving_no_tables(spark, "corpus"):
        for name, stage in upstream_stages:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
        return write_and_read_back(final_stage(spark, docs, sf_dir), output_dir)


def _select_with_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as an ``original`` struct, which operator outputs cannot overwrite."""
    return docs.select(*input_cols, F.struct("*").alias("original"))
