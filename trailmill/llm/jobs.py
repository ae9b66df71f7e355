"""Jobs that run each corpus operator with production settings on a full table, read from ``<name>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.compression_bands import apply_quality_rules
from trailmill.llm.embedding_dedup import embedding_near_duplicates
from trailmill.llm.exact_dedup import exact_duplicates
from trailmill.llm.html_extraction import extract_main_text, train_block_classifier
from trailmill.llm.jaccard_join import jaccard_join
from trailmill.llm.language_id import identify_language, train_language_trees
from trailmill.llm.license_scan import scan_licenses
from trailmill.llm.license_templates import FAMILY_NAMES, TEMPLATES
from trailmill.llm.mixing import MixConfig, mix_sources, with_size
from trailmill.llm.packing import pack_pieces
from trailmill.llm.quality_classifier import score_quality, train_quality_classifier
from trailmill.llm.secret_examples import generate_synthetic_findings
from trailmill.llm.secret_scan import scan_secrets, train_secret_forest
from trailmill.llm.tokenizer_alignment import GROUP_DIGESTS, align_tokenizers
from trailmill.llm.tokenizing import tokenize_and_split
from trailmill.scaling.scratch import materialize
from trailmill.sources.folders import join_path, glob_escape

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a production tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using a classifier trained with 20% of the labels held out."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    labels = (
        _read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(
        docs.select("doc_id", "text"), train_quality_classifier(docs, labels)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's word counts and compression ratios, and flag whether they are typical of prose."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using models trained with 25% of the documents held out."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predicted = identify_language(
        docs.select("doc_id", "text"), train_language_trees(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licences. The base columns cover only the MIT, Apache and GPL family-name templates."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(family_template_ids)
    )
    return scan_licenses(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and keep one per cluster."""
    return embedding_near_duplicates(
        _read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        _read_table(spark, data_dir, "documents"),
        default_tokenizer(),
        window=2_048,
        end_id=1,
    )
    packed = pack_pieces(pieces, window=2_048)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix, with source weights cycling through 5, 2 and 1."""
    sizes = with_size(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size"
    )
    mixed = mix_sources(materialize(sizes), MIX_CONFIG)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_join(
        _read_table(spark, data_dir, "documents"),
        width=3,
        threshold=0.9,
        count_links=False,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in every document and return the redacted text. ``source`` is used as the file path."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return scan_secrets(
        docs, train_secret_forest(generate_synthetic_findings(spark)), path="source"
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("bigint").alias("n_secrets"),
        F.to_json("secrets").alias("secrets"),
        F.col("redacted").alias("text"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer and a SentencePiece tokenizer for every document."""
    paths = map(default_tokenizer, ["byte_bpe_50k.json", "piece_bpe_32k.model"])
    return align_tokenizers(
        _read_table(spark, data_dir, "documents"), *paths, view=GROUP_DIGESTS
    ).documents


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and keep the longest in each group."""
    return exact_duplicates(_read_table(spark, data_dir, "documents"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(glob_escape(join_path(data_dir, f"{name}.parquet")))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids are in every fold, so they are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))
