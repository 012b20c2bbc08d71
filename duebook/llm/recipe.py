"""Production configuration for the corpus, shared by the pipeline and the report queries."""

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.decontamination import MatchThresholds
from duebook.llm.mixing import MixtureConfig
from duebook.llm.pivot_search import PivotSearch
from duebook.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net/"),
    UrlRule(ALLOW, "example.net/en/"),
    UrlRule(BLOCK, "example.com/de/"),
    UrlRule(ALLOW, "org/fr/"),
)
SHINGLE_WORDS = 4
NEAR_DUPLICATE_SEARCH = PivotSearch(max_distance=4)
BENCHMARK_MATCH_THRESHOLDS = MatchThresholds(words=10, coverage=1.0)
MIXTURE = MixtureConfig(weights=(3, 1, 2), scale=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``{name}.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
