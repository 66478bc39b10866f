"""Inputs for the built-in corpus jobs: a directory of Parquet tables and one of tokenizers."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


@dataclass(frozen=True)
class LabelSpec:
    """A 0/1 column of the ``labels`` table, with one of ``folds`` folds held out for evaluation."""

    column: str
    folds: int
    evaluation_fold: int

    def held_out(self) -> Column:
        """Return whether a row's ``doc_id`` is in the evaluation fold; false for a null id."""
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.evaluation_fold).alias("held_out")

    def for_training(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = spark.read.parquet(f"{data_dir}/labels.parquet")
        return labels.where(~self.held_out()).select(
            "doc_id", col(self.column).alias("label")
        )


QUALITY = LabelSpec("quality", folds=3, evaluation_fold=1)
TOXIC = LabelSpec("toxic", folds=5, evaluation_fold=0)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir}/{name}"
