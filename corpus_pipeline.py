"""Build a training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes the previous stage's output and the directory containing the other input tables.
Its output is written to Parquet and read back, so it can be inspected and an executor failure
recomputes at most one stage.

Every stage processes the full text, accepts nulls in any column, and returns empty output for empty
input. Duplicate rows are treated identically until deduplication. Extra columns pass through
regardless of name, except for ``copy``, which the last stage sets.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from duebook import storage
from duebook.llm import recipe
from duebook.llm.decontamination import Decontaminator
from duebook.llm.language_id import fit_language_identifier
from duebook.llm.quality import fit_quality_classifier
from duebook.llm.recipe import read_table
from duebook.llm.simhash import drop_near_duplicates
from duebook.operators.skew import ensure_min_partitions
from duebook.session import build_session


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Drops texts that are null, empty or have no letters, ties between languages, and texts that
    match no known language, such as other languages or gibberish. A null ``lang`` is allowed.
    """
    return fit_language_identifier(docs).keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the quality labels scores as good.

    Null text is treated as empty, and both are scored like any other text. A score of exactly 0.5
    passes, so all documents are kept when there are no labels.
    """
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact and near duplicates.

    The document with the smallest id is kept, with nulls sorted last. Identical rows count as
    duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.NEAR_DUPLICATE_SEARCH
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Null and empty texts are left unchanged. An empty benchmark makes this a no-op.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return Decontaminator(benchmark, recipe.BENCHMARK_MATCH_THRESHOLDS).clean(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source reaches its target share of words.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows get
    the same number of copies.
    """
    return recipe.MIXTURE.mix(docs)


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix, one row per copy.

    The input directory must also contain ``labels`` and ``benchmark``. Each stage's output is
    written under its name in ``out_dir``, which must not contain a previous run and defaults to a
    new temporary path in shared storage.
    """
    out_dir = out_dir or storage.new_temp_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, ensure_min_partitions(docs), sf_dir).write.parquet(
            f"{out_dir}/{name}.parquet"
        )
        docs = read_table(spark, out_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.out_dir)
