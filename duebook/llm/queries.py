"""Report queries that run each operator on a full corpus table with the production settings.

Operators that train a model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from duebook.llm import recipe
from duebook.llm.decontamination import Decontaminator
from duebook.llm.language_id import fit_language_identifier
from duebook.llm.language_model import score_documents
from duebook.llm.link_graph import classify_urls
from duebook.llm.neighbours import MultiprobeSearch
from duebook.llm.quality import fit_quality_classifier
from duebook.llm.recipe import read_table
from duebook.llm.simhash import near_duplicate_groups
from duebook.llm.style_tree import extract_main_text
from duebook.operators.skew import ensure_min_partitions


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to the host link graph."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), recipe.URL_RULES)
    return classified.drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    held_out = _in_fold(0, folds=10)
    return score_documents(_read_documents(spark, data_dir), ~held_out, order=3).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = fit_quality_classifier(docs, labels).score(docs)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(ensure_min_partitions(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document of its near-duplicate group."""
    docs = _read_documents(spark, data_dir)
    groups = near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.NEAR_DUPLICATE_SEARCH
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    decontaminator = Decontaminator(
        read_table(spark, data_dir, "benchmark"), recipe.BENCHMARK_MATCH_THRESHOLDS
    )
    return decontaminator.inspect(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return recipe.MIXTURE.assign_copies(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MultiprobeSearch().nearest(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
