"""Tests the disk usage of intermediate triples staged for support counting."""

from collections import Counter

from presslens.folders import get_file_size
from presslens.operators import grammar
from tests.comparison import row_multiset


def test_staged_triples_are_smaller_than_raw_text(spark):
    words = [
        ("Stadtverwaltung", "nsubj"),
        ("beschleunigt", "root"),
        ("Genehmigungsverfahren", "obj"),
    ]
    tree_sql = ", ".join(
        f"struct({tok_idx} as tok_idx, '{token}' as token, 1 as head, '{relation}' as relation, 1d as weight)"
        for tok_idx, (token, relation) in enumerate(words)
    )
    trees = spark.range(5000, numPartitions=2).selectExpr(
        "id as article_id", "0 as sent_idx", f"array({tree_sql}) as tree"
    )
    triples = grammar.extract_clause_triples(trees)
    assert (
        0 < sum(get_file_size(spark, file) for file in triples.inputFiles()) < 5000 * 8
    )
    assert row_multiset(triples, "subject", "support") == Counter(
        {("Stadtverwaltung", 5000): 5000}
    )
