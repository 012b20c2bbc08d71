"""Entity resolution: match duplicate client records and group contracts by shared buyer or payer."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    count_distinct,
    expr,
    ifnull,
    lower,
    regexp_replace,
    upper,
)

from duebook.functions.money import total
from duebook.functions.text import (
    WHITE_SPACE,
    strip,
    strip_to_null,
    strip_leading_zeros,
)
from duebook.operators.components import connected_components
from duebook.operators.payments import CONTRACT_KEY
from duebook.operators.skew import repartition_for_explode, lookup_join
from duebook.storage import materialize


def _normalize_name(col_name: str) -> Column:
    """Lowercase a name and remove accents and extra whitespace.

    Uses an Arrow UDF because Spark has no built-in Unicode decomposition.
    """

    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = regexp_replace(
        arrow_udf(normalize_nfd, "string")(col_name), r"\p{M}+", ""
    )
    return strip_to_null(regexp_replace(lower(unaccented), f"[{WHITE_SPACE}]+", " "))


def _build_same_document_edges(clients: DataFrame) -> DataFrame:
    """Link each record to the smallest id with the same document: one edge per record, not per pair."""
    duplicate_documents = (
        clients.groupBy("documento")
        .agg(F.min("id").alias("primero"), count("*").alias("n_registros"))
        .filter("n_registros > 1")
    )
    return lookup_join(clients, duplicate_documents, ["documento"], "inner").select(
        "id", "primero"
    )


def _explode_surname_patterns(names: DataFrame) -> DataFrame:
    """Explode each name into blocking keys (``patron``) with one wildcard position in the surname.

    The wildcard replaces a character or is inserted at any position. Two surnames are within edit
    distance 1 if and only if they share a pattern. Long patterns are hashed to bound the key size
    for very long surnames.
    """
    parts_sql = "nombres, left(apellidos, corte), substr(apellidos, corte + omite + 1)"
    pattern_sql = f"concat_ws('\\n', {parts_sql})"
    return (
        repartition_for_explode(names)
        .withColumn("omite", expr("explode(array(0, 1))"))
        .withColumn("corte", expr("explode(sequence(0, length(apellidos) - omite))"))
        .withColumn("patron", expr(pattern_sql))
        .withColumn(
            "patron", expr("if(octet_length(patron) > 64, sha2(patron, 256), patron)")
        )
    )


def _build_similar_name_edges(clients: DataFrame) -> DataFrame:
    """Link records to those that have no document and a fuzzy-matching name.

    All surnames that share a pattern are within edit distance 1, so linking them to the pattern's
    smallest id without a document yields the same components as an all-pairs comparison.
    """
    name_cols = ["nombres", "apellidos"]
    named_clients = clients.dropna(subset=name_cols)
    names_without_document = (
        named_clients.filter("documento IS NULL")
        .groupBy(*name_cols)
        .agg(F.min("id").alias("id"))
    )
    pattern_min_ids = (
        _explode_surname_patterns(names_without_document)
        .groupBy("patron")
        .agg(F.min("id").alias("eje"))
    )
    candidates = lookup_join(
        named_clients,
        names_without_document.select("nombres").distinct(),
        ["nombres"],
        "left_semi",
    )
    distinct_names = candidates.groupBy(*name_cols).agg(F.min("id").alias("primero"))
    pattern_matches = lookup_join(
        _explode_surname_patterns(distinct_names), pattern_min_ids, ["patron"], "inner"
    )
    name_matches = materialize(
        pattern_matches.select(*name_cols, "primero", "eje").distinct()
    )
    # Patterns are generated once per distinct name, so propagate matches to all records with that name.
    matched_clients = lookup_join(
        named_clients, name_matches.drop("eje").distinct(), name_cols, "inner"
    )
    return name_matches.select("primero", "eje").union(
        matched_clients.select("id", "primero")
    )


def resolve_client_identities(clients: DataFrame) -> DataFrame:
    """Assign each client record a master id (the smallest id in its cluster) and the cluster size.

    Two records match if their documents are equal ignoring case and leading zeros, or if at
    least one has no document and their names fuzzy-match. Matching is transitive.
    """
    normalized_clients = materialize(
        clients.select(
            "id",
            strip_leading_zeros(upper(strip("documento"))).alias("documento"),
            _normalize_name("nombres").alias("nombres"),
            _normalize_name("apellidos").alias("apellidos"),
        )
    )
    edges = _build_same_document_edges(normalized_clients).union(
        _build_similar_name_edges(normalized_clients)
    )
    roots = connected_components(edges).toDF("id", "root")
    members = normalized_clients.join(roots, "id", "left").selectExpr(
        "id AS cliente_id", "coalesce(root, id) AS maestro_id", "documento"
    )
    cluster_sizes = members.groupBy("maestro_id").agg(
        count("*").alias("n_registros"),
        count_distinct("documento").alias("n_documentos"),
    )
    return lookup_join(
        members.drop("documento"), cluster_sizes, ["maestro_id"], "inner"
    )


def build_payer_groups(
    book: DataFrame, processes: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Group contracts that share a buyer or payer, directly or transitively, and sum their debt.

    Only documents are graph nodes: each contract links its documents to its smallest one. Most
    contracts have a single document and therefore add no edges.
    """
    debts = materialize(book.select("codigo_proforma", "deuda"))
    pair_cols = (
        "codigo_proforma",
        strip_to_null("documento_cliente").alias("documento"),
    )
    pairs = (
        processes.select(*pair_cols)
        .union(raw_payments.select(*pair_cols))
        .distinct()
        .dropna()
    )
    contract_documents = materialize(
        lookup_join(pairs, debts, CONTRACT_KEY, "left_semi")
    )
    min_documents = contract_documents.groupBy(*CONTRACT_KEY).agg(
        F.min("documento").alias("ancla")
    )
    edges = lookup_join(
        contract_documents, min_documents, CONTRACT_KEY, "inner"
    ).select("documento", "ancla")
    roots = connected_components(edges).toDF("documento", "root")

    def with_component_id(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, roots, ["documento"])
        return joined.withColumn("circulo", ifnull("root", "documento"))

    members = with_component_id(
        debts.join(
            min_documents.withColumnRenamed("ancla", "documento"),
            "codigo_proforma",
            "left",
        )
    ).select("codigo_proforma", "deuda", "circulo")
    documents = with_component_id(
        contract_documents.select("documento").distinct()
    ).select("circulo", "documento")
    component_totals = (
        members.unionByName(documents, allowMissingColumns=True)
        .groupBy("circulo")
        .agg(
            F.min("codigo_proforma").alias("grupo"),
            count("codigo_proforma").alias("n_contratos"),
            count("documento").alias("n_documentos"),
            total("deuda").alias("deuda_grupo"),
        )
    )
    return lookup_join(members, component_totals, ["circulo"]).selectExpr(
        "codigo_proforma",
        "coalesce(grupo, codigo_proforma) AS grupo",
        "coalesce(n_contratos, 1) AS n_contratos",
        "coalesce(n_documentos, 0) AS n_documentos",
        "coalesce(deuda_grupo, deuda) AS deuda_grupo",
    )
