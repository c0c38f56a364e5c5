"""Prepare a training corpus from the ``documents`` table, stage by stage.

Each stage takes the rows that the stage before kept, read again from Parquet, and returns rows
with the same columns; the last adds how often a text is drawn.  ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.decontamination import without_passages
from courtline.llm.line_quality import judge_texts
from courtline.llm.mixing import mix_to_weights
from courtline.llm.queries import MIX_LEVELS, MIX_WEIGHTS, surrogate_key, table, with_domain
from courtline.llm.similar_texts import without_similar
from courtline.llm.surrogates import replace_private
from courtline.session import new_run_dir


#: Where a stage keeps the table's other columns, so that what an operator adds can't clash with them.
OTHERS = "other columns of the table"


def text_only(docs: DataFrame) -> DataFrame:
    """Id and text of each row, the other columns put away as one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias(" "), *others).alias(OTHERS))


def same_columns(new: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the length of the new text."""
    def column(name):
        if name in ("doc_id", "text"):
            return F.col(name)
        return F.length("text").cast("long").alias(name) if name == "n_chars" else F.col(f"`{OTHERS}`.`{name}`")
    return new.select(*map(column, docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only texts that the quality rules keep.  Texts without words go; repeated rows share their fate."""
    return same_columns(judge_texts(text_only(docs), table(spark, sf_dir, "labels")).where("kept"), docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that share 80 % of their 5-word runs, only the one with the smallest id.

    Texts without words are like no other and stay, as do rows without an id.
    """
    return without_similar(docs, width=5, percent=80)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, without the passages that their texts share with benchmark items."""
    return same_columns(without_passages(text_only(docs), table(spark, sf_dir, "benchmark")), docs)


def no_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, with surrogates in place of private data."""
    return same_columns(replace_private(text_only(docs), surrogate_key()), docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each text as often as the target weights draw it, with its ``epoch``, ``domain`` and ``n_tokens``.

    These three replace columns of the same names.  Texts without words are never drawn.
    """
    return mix_to_weights(with_domain(docs), MIX_LEVELS, MIX_WEIGHTS)


STAGES = [
    ("quality", good_quality),
    ("similar texts", one_of_similar),
    ("benchmark passages", no_benchmark_passages),
    ("private data", no_private_data),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
