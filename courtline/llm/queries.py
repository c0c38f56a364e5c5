"""The text operators applied to a folder of tables, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.archives import read_history, write_archives
from courtline.llm.decontamination import N_HIT, find_passages
from courtline.llm.language import identify_languages
from courtline.llm.line_quality import judge_texts
from courtline.llm.mixing import mix_to_weights
from courtline.llm.page_text import main_text
from courtline.llm.pitman_yor import score_texts
from courtline.llm.similar_texts import similar_groups
from courtline.llm.surrogates import replace_private
from courtline.llm.token_count import count_tokens
from courtline.llm.url_filter import filter_urls
from courtline.session import ensure_checkpoint_dir, new_run_dir

#: Weights of the mix: short texts, which the tables hold most of, get a fifth of the tokens.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {("short",): 1, ("long",): 4}
#: Host, path and verdict of the rules for URLs.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Environment variable with the key from which surrogates are derived; without it a fixed one is used.
SURROGATE_KEY = "COURTLINE_SURROGATE_KEY"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_hash(column: str) -> str:
    return f"crc32(cast({column} as string))"


def with_domain(docs: DataFrame) -> DataFrame:
    """A text's domain is its length class, as the tables name no other."""
    return docs.withColumn("domain", F.when(F.length("text") < 1000, "short").otherwise("long"))


def surrogate_key() -> str:
    return os.environ.get(SURROGATE_KEY, "courtline")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, sf_dir, "pages"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every text; a fifth of the ids is held out from training."""
    return score_texts(table(spark, sf_dir, "documents"), F.expr(f"{id_hash('doc_id')} % 5 = 1"))


def token_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The texts of a mix to target weights: id, groups, tokens and epoch of each draw."""
    docs = table(spark, sf_dir, "documents")
    slim = with_domain(docs).withColumn("tokens", F.coalesce(F.expr(r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"), F.lit(0)).cast("long"))
    return mix_to_weights(slim.select("doc_id", *MIX_LEVELS, "tokens"), MIX_LEVELS, MIX_WEIGHTS, tokens=F.col("tokens")).drop("tokens")


def text_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every text; a quarter of the ids is held out from training."""
    found = identify_languages(table(spark, sf_dir, "documents"), F.expr(f"{id_hash('doc_id')} % 4 <> 2"))
    return found.select("doc_id", F.coalesce(F.expr(f"{id_hash('doc_id')} % 4 = 2"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts on every text and whether it is worth keeping."""
    return judge_texts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), keep=["doc_id"])


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every text under the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return count_tokens(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["doc_id"])


def capture_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back in the order of its URL's captures.

    The table has no capture times; pages are taken to be captured a second apart, by id, over some 30 years.
    """
    pages = table(spark, sf_dir, "pages")
    folder = new_run_dir(spark, "archives")
    write_archives(pages, folder, F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod("page_id", F.lit(1_000_000_000))))
    kind = dict(pages.dtypes)["page_id"]
    return read_history(spark, folder).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "captured_at"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every text shares with the benchmark's items."""
    found = find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.expr(N_HIT).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar texts that every text is in."""
    return similar_groups(table(spark, sf_dir, "documents"))


def private_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text with surrogates for its private data."""
    return replace_private(table(spark, sf_dir, "documents"), surrogate_key()).select("doc_id", "text", "n_private")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the rules for URLs allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")
