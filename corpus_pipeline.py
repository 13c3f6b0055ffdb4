"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps, with the columns of ``documents``; the last returns token ids. Between
stages the documents are written to shared storage and read back, so a failure
repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.byte_pairs import RANKS_FILE, encode, read_vocabulary
from cellsmith.llm.contamination import find_leaks
from cellsmith.llm.language_mix import UNDETERMINED, identify, learn_languages
from cellsmith.llm.repeated_lines import delete_repeated_lines
from cellsmith.llm.similar_sets import similar_documents
from cellsmith.sources.tables import read_table, stored


#: Benchmark items with fewer words are answers like "Paris", which any text may hold.
LEAST_ITEM_WORDS = 5


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, so that no name clashes with one that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def _unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of ``columns``, some of them changed."""
    changed = {"text": F.col("text")} | changed
    return docs.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, which have no language, and fill in missing ``lang`` values.

    Languages are learnt from the documents whose ``lang`` is known. If there are none, documents with
    letters stay as they are.
    """
    names, table = learn_languages(docs)
    found = identify(_packed(docs), names, table)
    known = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    kept = found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}"))
    return _unpacked(kept, docs.columns, lang=F.coalesce(F.col("document.lang"), known))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated lines, and documents of which only white space is left."""
    kept = delete_repeated_lines(_packed(docs)).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _unpacked(kept, docs.columns, n_chars=F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table with ``LEAST_ITEM_WORDS`` words or more."""
    items = read_table(spark, folder, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_ITEM_WORDS)
    leaks = find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids, with the rank file in ``TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode(docs, vocabulary)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
