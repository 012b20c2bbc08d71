"""All names and identity numbers here are made up for the tests."""

import random

from duebook.operators.components import connected_components
from duebook.operators.identity import resolve_client_identities
from tests.support import make_df, make_raw_df, collect_rows


def test_connected_components_on_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(300, 700))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_rows(
            connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
        )
        == expected
    )


def test_plan_size_estimate_does_not_compound_across_iterations(spark):
    components_df = connected_components(spark.range(20).selectExpr("id", "id + 1"))
    estimated_bytes = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes < 1 << 20


def test_links_client_records_by_document_or_by_name_when_document_is_missing(spark):
    long_name = "ab" * 300
    client_records = [
        ("0042", "José  Luis", "Peña"),
        (" 42\t", None, None),
        (None, "jose\u0301 luis", "PENNA"),
        ("77", "Jose Luis", "Pennas"),
        ("88", "Jose Luis", "Pennasa"),
        ("91", "Eva", "Sol"),
        ("92", "Eva", "Sol"),
        ("000", "Eva", "Slo"),
        (None, None, "Sol"),
        (None, None, "Sol"),
        (None, "Ana", long_name + "c"),
        ("93", "Ana", long_name + "d"),
        ("94", "Ana", long_name + "dd"),
    ]
    rows = [
        dict(zip(("documento", "nombres", "apellidos"), row)) for row in client_records
    ]
    identities = collect_rows(
        resolve_client_identities(make_raw_df(spark, "clientes", rows))
    )
    assert [master_id for _, master_id, _, _ in identities] == [
        1,
        1,
        1,
        1,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
    ]
    assert identities[0] == (1, 1, 4, 2)
    assert identities[7] == (8, 8, 1, 0)
