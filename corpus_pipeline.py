"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on every row that the
stage before it kept.  :func:`run` writes each stage's result as Parquet under
the shared checkpoint folder and hands the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import language_id, near_duplicates, quality_rules, token_packing
from telemetra.llm.common import stored, table
from telemetra.llm.queries import tokenizer_file
from telemetra.operators.joins import lookup_join


def _given(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, out of the way of the columns that a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language, and fill in the languages that are missing.

    Null and empty texts, and texts without a letter, have no language.
    """
    found = language_id.identify_languages(docs.select(_given(docs), "text"), language_id.fit_languages(docs))
    known = found.filter(F.col("lang_pred") != language_id.UNDETERMINED)
    lang = F.coalesce("given.lang", "lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col(f"given.`{c}`") for c in docs.columns])


KEY = ["id_", "v1_", "v2_"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``given`` and a key of each document's id and text; a null id counts as empty text."""
    keys = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")), *near_duplicates.text_key()]
    return docs.select(_given(docs), *[key.alias(name) for key, name in zip(keys, KEY, strict=True)])


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    keyed = _keyed(docs)
    judged = quality_rules.judge_quality(keyed.select(*KEY, "given.lang", "given.source", "given.text"))
    rejected = judged.filter("NOT kept").select(*KEY).distinct()
    return lookup_join(keyed, stored(rejected, "rejected"), KEY, "left_anti").select("given.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates.

    All null and empty texts are one class.  Where no document of a class has an
    id, one of them stays all the same.
    """
    keyed = _keyed(docs)
    classes = stored(near_duplicates.group_near_duplicates(docs), "classes")
    own_key = [F.coalesce(F.col("id").cast("string"), F.lit("")), F.col("v1"), F.col("v2")]
    own_key = [key.alias(name) for key, name in zip(own_key, KEY, strict=True)]
    own = classes.filter(F.col("id").eqNullSafe(F.col("class_id")))
    kept = own.groupBy("label").agg(F.min(F.struct(*own_key)).alias("k")).select("k.*", F.lit(True).alias("kept"))
    counted = classes.select(*own_key).groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).join(kept, KEY, "left")
    counted = stored(counted, "choice")
    gone = counted.filter("kept IS NULL OR rows > 1").select(*KEY)
    single = lookup_join(keyed, gone, KEY, "left_anti")
    # Rows repeated whole, id included, leave one of them.
    repeated = counted.filter("kept AND rows > 1").select(*KEY)
    one = lookup_join(keyed, repeated, KEY, "left_semi").dropDuplicates(KEY)
    return single.union(one).select("given.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every kept document in training sequences."""
    return token_packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
