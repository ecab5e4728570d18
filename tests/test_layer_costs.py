"""Tests that layer build optimizations are applied and do not change results."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from burnish.functions import text
from burnish.plans.layers import Preset, build_layers

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("own_limit, applied", [(None, "8000"), ("20000", "20000")])
def test_layer_build_sets_codegen_method_limit_unless_configured(
    spark, tmp_path, own_limit, applied
):
    session, observed_limits = spark.newSession(), []
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if own_limit:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own_limit)

    def record_limit(run):
        observed_limits.append(run.table.sparkSession.conf.get(HUGE_METHOD_LIMIT_KEY))

    source = str(tmp_path / "input.parquet")
    session.range(3).write.parquet(source)
    build_layers(
        session,
        source,
        "gold",
        str(tmp_path / "layers"),
        preset=Preset("probe", record_limit, record_limit, record_limit),
    )
    assert observed_limits == [applied] * 3
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own_limit


def test_plain_text_fast_paths_match_full_normalization(table):
    # Synthetic inputs covering whitespace, control characters and Unicode homoglyphs.
    fragments = [
        "",
        " ",
        "\n",
        "\x00",
        "\x1f",
        "\x7f",
        "\xa0",
        "\u2028",
        "a",
        "NULL",
        "n/a",
        "İ",
        "Σ",
        "Ａ",
        "😀",
    ]
    padded = [f"{space}None{space}" for space in text.WHITESPACE]
    df = table(
        "cell string", None, *padded, *map("".join, product(fragments, repeat=3))
    )
    col = F.col("cell")
    for optimized, reference in [
        (text.repair(col), text.trim(text.blank_controls(text.nfkc(col)))),
        (
            text.match_key(col),
            F.regexp_replace(text.fold(col), f"[{text.SPACE_CLASS}]+", " "),
        ),
        (text.null_if_token(col), F.when(~text.fold(col).isin(*text.NULL_TOKENS), col)),
        (
            text.label_or_unknown(col),
            F.when(text.fold(col) != "", text.fold(col)).otherwise(text.UNKNOWN),
        ),
    ]:
        assert [
            row
            for row in df.select(col, optimized, reference).collect()
            if row[1] != row[2]
        ] == []
