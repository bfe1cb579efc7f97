"""Corpus table readers and settings shared by queries and pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.columns import ColumnOrName
from tallyglass.llm.examples import Fold
from tallyglass.llm.mixing import plan_mix, repeating_weights
from tallyglass.llm.url_filter import Rule
from tallyglass.sources.tables import table_path

# Labels in these folds are held out from training so they can be used to measure accuracy.
QUALITY_HOLDOUT = Fold(0, 5)
TOXICITY_HOLDOUT = Fold(1, 3)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Hostname keywords for gambling, drug, pornography, spam and piracy sites.
BLOCKED_HOST_WORDS = (
    "bets",
    "casino",
    "poker",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "spam",
    "warez",
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_training_labels(
    spark: SparkSession, data_dir: str, holdout: Fold
) -> DataFrame:
    """Load the ``labels`` table, excluding the holdout fold."""
    return read(spark, data_dir, "labels").filter(~holdout.holds())


def build_mix_plan(documents: DataFrame, size: ColumnOrName) -> DataFrame:
    """Plan a mix at 150% of corpus size, cycling source weights 3, 1, 2, capped at two epochs."""
    return plan_mix(
        documents, size, repeating_weights([3, 1, 2]), budget_ratio=1.5, max_rate=2
    )
