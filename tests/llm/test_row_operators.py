"""Contract tests for edge-case inputs, shared by all row-level operators that add columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, create_texts_df
from trailmill.llm.compression_bands import apply_quality_rules
from trailmill.llm.html_extraction import extract_main_text
from trailmill.llm.language_id import identify_language, train_language_trees
from trailmill.llm.license_scan import license_word_idf, scan_licenses
from trailmill.llm.quality_classifier import HASH_BITS, score_quality
from trailmill.llm.secret_scan import scan_secrets
from trailmill.schemas import literal_table

INPUT_SCHEMA = "doc_id bigint, text string, html string, source string"


@pytest.fixture(
    scope="module",
    params=["rules", "classifier", "language", "licenses", "html", "secrets"],
)
def operator(request, spark):
    sample_df = create_texts_df(spark, [prose(0, 200)])
    match request.param:
        case "rules":
            return apply_quality_rules
        case "classifier":
            return lambda df: score_quality(
                df, np.linspace(-1, 1, 1 << HASH_BITS, dtype=np.float32)
            )
        case "language":
            trees = train_language_trees(sample_df.withColumn("lang", F.lit("aa")))
            return lambda df: identify_language(df, trees)
        case "licenses":
            idf = license_word_idf(sample_df)
            return lambda df: scan_licenses(df, idf=idf)
        case "html":
            return extract_main_text
        case "secrets":
            forest = request.getfixturevalue("forest")
            return lambda df: scan_secrets(df, forest, path="source")


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(literal_table(spark, [], INPUT_SCHEMA)).collect() == []


def test_preserves_all_null_rows(spark, operator):
    assert (
        len(operator(literal_table(spark, [(None,) * 4] * 2, INPUT_SCHEMA)).collect())
        == 2
    )


def test_duplicate_rows_get_identical_results_regardless_of_adjacent_rows(
    spark, operator
):
    rows = [(None, text, text, None) for text in [*EDGE_CASE_TEXTS, prose(1, 400)]]
    result = operator(
        literal_table(spark, rows + rows[::-1], INPUT_SCHEMA).coalesce(1)
    ).collect()
    assert len(result) == 2 * len(rows) and result == result[::-1]


def test_handles_invalid_utf8(spark, operator):
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8 = F.lit(b"ab\xff\xfe cd\xc3").cast("string")
    df = literal_table(spark, [(1,)], INPUT_SCHEMA).withColumns(
        {"text": invalid_utf8, "html": invalid_utf8}
    )
    assert len(operator(df).drop("text", "html", "redacted").collect()) == 1


def test_overwrites_conflicting_columns_and_preserves_others(spark, operator):
    df = literal_table(
        spark, [(1, prose(2, 80), f"<p>{prose(2, 80)}", "web")], INPUT_SCHEMA
    )
    baseline = operator(df).first().asDict()
    extra_columns = {"col": 1, "word": 2, "path": 3, "a.b": 4, "value": 5}
    conflicting_columns = {name: "stale" for name in baseline if name not in df.columns}
    extended_df = df.withColumns(
        {
            name: F.lit(value)
            for name, value in (extra_columns | conflicting_columns).items()
        }
    )
    assert operator(extended_df).first().asDict() == baseline | extra_columns


def test_plan_has_no_shuffle_and_filter_does_not_reevaluate_operator(
    spark, sample_dir, operator, capsys
):
    df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "html", F.col("text")
    )
    result_df = operator(df)
    result_df.filter(F.col(result_df.columns[-1]).isNotNull()).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") + plan.count("regexp_extract_all(lower") == 1
    )
