"""Tests that the parser builds trees within existing partitions, regardless of Arrow batch boundaries."""

from presslens.models.parser import DependencyParser
from presslens.operators.tokens import repartition_by_sentence, explode_tokens
from presslens.operators.words import learn_word_classes
from tests import examples
from tests.execution import get_shuffle_partition_counts


def test_parsing_adds_no_shuffle_and_is_independent_of_batch_size(spark, settings):
    words = [
        ("Die", "DET", 1, "det"),
        ("Stadt", "NOUN", 2, "nsubj"),
        ("baut", "VERB", -1, "root"),
    ]
    schema = "article_id long, sent_idx int, tok_idx int, token string, tag string, head_idx int, relation string"
    treebank = examples.create_df(
        spark, schema, [(1, 0, tok_idx, *word) for tok_idx, word in enumerate(words)]
    )
    parser = DependencyParser.train(treebank.drop("tag"), learn_word_classes(treebank))
    rows = [
        (article_id, 0, "Die Stadt baut " * (article_id % 4))
        for article_id in range(40)
    ]
    tokens = explode_tokens(
        repartition_by_sentence(
            examples.create_df(
                spark, "article_id long, sent_idx int, sentence string", rows
            )
        )
    )
    assert len(get_shuffle_partition_counts(parser.trees(tokens), "article_id")) == 1

    trees = {row.article_id: row.tree for row in parser.trees(tokens).collect()}
    assert {article_id: len(tree) for article_id, tree in trees.items()} == {
        n: 3 * (n % 4) for n in range(40) if n % 4
    }
    assert [word["head"] for word in trees[1]] == [1, 2, 2]
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            "spark.sql.execution.arrow.maxBytesPerBatch": "200",
        }
    )
    assert {row.article_id: row.tree for row in parser.trees(tokens).collect()} == trees
