"""Tests for parser and coreference held-out accuracy and invariants, and for grammar rules against examples and references."""

import random
from collections import Counter, defaultdict

import pytest

from presslens.models.choices import TrainingConfig
from presslens.models.coreference import PRONOUNS, CoreferenceResolver
from presslens.models.parser import DependencyParser, repair_trees
from presslens.operators import grammar
from presslens.operators.tokens import (
    explode_tokens,
    extract_sentences,
    extract_titles_and_sentences,
)
from presslens.operators.words import learn_word_classes, tag_word_classes
from presslens.plans.grammar import queries
from presslens.plans.inputs import Collection
from presslens.plans.sql import load_sql
from tests import examples
from tests.comparison import row_multiset, connect

WORD_SCHEMA = (
    "struct<tok_idx int, token string, head int, relation string, weight double>"
)
TREES_SCHEMA = f"article_id int, sent_idx int, tree array<{WORD_SCHEMA}>"


@pytest.fixture(scope="module")
def tables(spark, sample) -> Collection:
    return Collection(spark, sample)


@pytest.fixture(scope="module")
def word_classes(tables):
    return learn_word_classes(tables["tagged_tokens"])


@pytest.fixture(scope="module")
def parses(spark, sample) -> dict[tuple, dict[int, tuple]]:
    return edges_to_parses(queries.dependency_edges(spark, sample))


def edges_to_parses(edges) -> dict[tuple, dict[int, tuple]]:
    """Map token index to (token, head, relation) for each sentence with at least one edge."""
    parses = defaultdict(dict)
    rows = zip(*edges.toArrow().to_pydict().values())
    for *sentence_key, source, source_idx, relation, target, target_idx, weight in rows:
        assert 0 <= weight <= 1
        parses[tuple(sentence_key)].setdefault(source_idx, (source, -1, "root"))
        parses[tuple(sentence_key)][target_idx] = target, source_idx, relation
    return parses


def held_out_parses(tables_dir: str) -> dict[tuple, dict[int, tuple]]:
    parses = defaultdict(dict)
    for text_id, sent_idx, tok_idx, *word in (
        connect(tables_dir).sql("FROM parsed_tokens WHERE text_id % 5 = 0").fetchall()
    ):
        parses[True, text_id, sent_idx][tok_idx] = tuple(word)
    return parses


def is_tree(parse: dict[int, tuple]) -> bool:
    visited = [idx for idx, word in parse.items() if word[1] == -1][:1]
    for head in visited:
        visited += [
            idx
            for idx, word in parse.items()
            if word[1] == head and word[2] is not None
        ]
    return len(visited) == len(parse)


def reference_triples(parse: dict[int, tuple]) -> list[tuple]:
    def get_children(head: int, *relations: str) -> list[int]:
        return [
            idx
            for idx in sorted(parse)
            if parse[idx][1] == head and (not relations or parse[idx][2] in relations)
        ]

    def get_subtree(root: int, *excluded_relations: str) -> list[int]:
        children = [
            idx
            for idx in get_children(root)
            if parse[idx][2] not in ("punct", "acl", *excluded_relations)
        ]
        return sorted(
            [root, *(descendant for idx in children for descendant in get_subtree(idx))]
        )

    triples = []
    for idx, (_, verb, relation) in parse.items():
        if relation in ("obj", "obl") and verb >= 0:
            _, verb_head, verb_relation = parse[verb]
            subjects = (
                [verb_head]
                if verb_relation == "acl"
                else get_children(verb, "nsubj")
                or (verb_relation == "conj" and get_children(verb_head, "nsubj"))
            )
            if subjects:
                predicate = sorted(
                    [verb, *get_children(verb, "aux", "advmod")]
                ) + get_children(idx, "case")
                parts = (
                    get_subtree(subjects[0], "case"),
                    predicate,
                    get_subtree(idx, "case"),
                )
                triples.append(
                    (
                        idx,
                        *(
                            " ".join(parse[tok_idx][0] for tok_idx in part)
                            for part in parts
                        ),
                    )
                )
    return triples


def f1_score(predicted: set, gold: set) -> float:
    return 2 * len(predicted & gold) / (len(predicted) + len(gold))


def test_held_out_labelled_attachment_score_meets_threshold(sample, parses):
    is_correct = [
        parses[sentence_key].get(idx) == word
        for sentence_key, parse in held_out_parses(sample).items()
        for idx, word in parse.items()
        if word[2] and word[1] is not None and word[1] >= 0
    ]
    assert sum(is_correct) / len(is_correct) >= 0.93


def test_each_title_and_fragment_parses_to_one_tree_determined_by_its_tokens(
    spark, odd_sample
):
    parses = edges_to_parses(queries.dependency_edges(spark, odd_sample))
    parse_by_tokens = {}
    tokens_sql = f"SELECT false, article_id, sent_idx, list(token ORDER BY tok_idx) FROM ({load_sql('token_table')})"
    for *sentence_key, tokens in (
        connect(odd_sample)
        .sql(f"{tokens_sql} GROUP BY ALL HAVING count(*) > 1")
        .fetchall()
    ):
        parse = parses[tuple(sentence_key)]
        assert [parse[idx][0] for idx in sorted(parse)] == tokens
        assert is_tree(parse)
        assert parse_by_tokens.setdefault(tuple(tokens), parse) == parse


def test_noun_phrases_include_parentheticals_and_adjectives(
    spark, tables, word_classes
):
    parser = DependencyParser.train(tables.texts("parsed_tokens"), word_classes)
    title = "Glelbyria Prülmeimić (XQFM) zwompuxt wengündtes Jölkarvheits"
    body = "Er zwompuxt einen quaskeskten Schwordaun."
    trees = parser.trees(
        explode_tokens(
            extract_titles_and_sentences(examples.articles(spark, (title, None, body)))
        )
    )
    assert row_multiset(
        grammar.extract_clause_triples(trees), "sent_idx", "subject", "target"
    ) == Counter(
        [
            (-1, "Glelbyria Prülmeimić XQFM", "wengündtes Jölkarvheits"),
            (0, "Er", "einen quaskeskten Schwordaun"),
        ]
    )


def test_triples_match_dependency_edges_and_treebank(spark, sample, parses):
    def collect_triples(trees: dict) -> set[tuple]:
        return {
            (*sentence_key, *triple)
            for sentence_key, parse in trees.items()
            for triple in reference_triples(parse)
        }

    rows = queries.clause_triples(spark, sample).collect()
    assert Counter(row[:7] for row in rows) == Counter(collect_triples(parses))
    support = Counter((row.held_out, *row[4:7]) for row in rows)
    assert all(
        row.support == support[row.held_out, *row[4:7]] and 0 <= row.confidence <= 1
        for row in rows
    )

    gold_parses = {
        sentence_key: parse
        for sentence_key, parse in held_out_parses(sample).items()
        if is_tree(parse)
    }
    assert (
        f1_score(
            {row[:7] for row in rows if row[:3] in gold_parses},
            collect_triples(gold_parses),
        )
        >= 0.85
    )


def test_random_heads_are_repaired_to_trees_whose_triples_match_reference(spark):
    rng = random.Random(0)
    relations = [
        "obj",
        "obl",
        "nsubj",
        "nsubj",
        "acl",
        "conj",
        "case",
        "aux",
        "punct",
        "det",
    ]
    random_parses = [
        [
            (idx, f"w{idx}", rng.randrange(length), rng.choice(relations), 0.5)
            for idx in range(length)
        ]
        for length in rng.choices(range(1, 20), k=400)
    ]
    trees = repair_trees(
        examples.create_df(
            spark,
            TREES_SCHEMA,
            [(article_id, 0, tree) for article_id, tree in enumerate(random_parses)],
        )
    )
    parses = edges_to_parses(grammar.extract_dependency_edges(trees))
    assert all(
        is_tree(parse) and len(parse) == len(random_parses[article_id])
        for (article_id, _), parse in parses.items()
    )
    expected = [
        (*sentence_key, *triple)
        for sentence_key, parse in parses.items()
        for triple in reference_triples(parse)
    ]
    assert row_multiset(
        grammar.extract_clause_triples(trees).drop("confidence", "support")
    ) == Counter(expected)


def test_extracts_triples_for_verb_with_thousands_of_objects(spark):
    objects = [(idx, f"w{idx}", 1, "obj", 0.5) for idx in range(2, 30_000)]
    tree = [(0, "Mira", 1, "nsubj", 0.5), (1, "lobt", 1, "root", 1.0), *objects]
    triples = grammar.extract_clause_triples(
        examples.create_df(
            spark, TREES_SCHEMA, [(1, 0, tree), (2, 0, []), (3, 0, None)]
        )
    )
    expected = [("Mira", "lobt", word[1], 0.25) for word in objects]
    assert row_multiset(
        triples, "subject", "relation", "target", "confidence"
    ) == Counter(expected)


def test_parser_builds_trees_without_training_examples(spark, tables, word_classes):
    parser = DependencyParser.train(
        tables.texts("parsed_tokens"), word_classes, TrainingConfig(max_examples=0)
    )
    trees = parser.trees(
        explode_tokens(
            extract_sentences(examples.articles(spark, (None, None, "a b c")))
        )
    )
    assert row_multiset(grammar.extract_dependency_edges(trees), "relation") == {
        ("dep",): 2
    }


def test_negations_and_quantifiers_flip_inference_polarity(spark):
    words_by_tag = {
        "NOUN": "Stadt Plan Werft Bürger",
        "PROPN": "Mira",
        "VERB": "lobt baut",
        "CONJ": "weil wenn",
        "NUM": "3",
    }
    rows = [
        (word, tag) for tag, words in words_by_tag.items() for word in words.split()
    ] + [("-", "X")] * 9
    expected = {
        "Mira lobt den Plan": "up up up up",
        "Mira lobt keine Werft, weil er baut": "up down up down up up up up",
        "Keine Stadt baut ohne Plan": "up down down down up",
        "Mira baut nie nicht so": "up up down down up",
        "Alle neuen Bürger Mira lobt Mira wenn er baut": "up down down down up up up down down",
        "nicht 3 Bürger lobt ohne – Plan": "up down flat down down up up",
    }
    tokens = explode_tokens(
        extract_sentences(examples.articles(spark, (None, None, ".".join(expected))))
    )
    tagged = tag_word_classes(
        tokens,
        learn_word_classes(examples.create_df(spark, "token string, tag string", rows)),
    )
    actual = grammar.with_inference_polarity(tagged).orderBy("tok_idx").collect()
    for sent_idx, polarities in enumerate(expected.values()):
        assert (
            " ".join(token.polarity for token in actual if token.sent_idx == sent_idx)
            == polarities
        )


def links(mentions: list[tuple], target_kind: str) -> set[tuple]:
    """Link each mention of `target_kind` to the nearest preceding name in its coreference chain."""
    antecedent_links, last_name_position = set(), {}
    for text_id, *position, kind, chain in sorted(mentions):
        if (
            chain is not None
            and (text_id, chain) in last_name_position
            and kind == target_kind
        ):
            antecedent_links.add(
                (text_id, *position, *last_name_position[text_id, chain])
            )
        if kind == "name":
            last_name_position[text_id, chain] = position
    return antecedent_links


def test_coreference_meets_held_out_f1_thresholds_and_keeps_all_pronouns(spark, sample):
    rows = queries.pronoun_coreference(spark, sample).collect()
    sql = connect(sample).sql
    predicted = [(*row[1:5], row.chain_key) for row in rows if row.held_out]
    gold = sql(
        "SELECT text_id, sent_idx, tok_idx, kind, chain FROM marked_mentions WHERE text_id % 5 = 0"
    ).fetchall()
    for kind, min_f1 in {"name": 0.88, "description": 0.75, "pronoun": 0.62}.items():
        assert f1_score(links(predicted, kind), links(gold, kind)) >= min_f1

    positions_sql = (
        f"SELECT article_id, sent_idx, tok_idx FROM ({load_sql('token_table')})"
    )
    pronouns = sql(
        f"{positions_sql} WHERE lower(token) IN {tuple(PRONOUNS)}"
    ).fetchall()
    assert Counter(
        row[1:4] for row in rows if row.kind == "pronoun" and not row.held_out
    ) == Counter(pronouns)
    chains = defaultdict(list)
    for row in sorted(rows):
        assert (
            (row.label is None)
            == (row.chain_key is None)
            == (row.representative is None)
        )
        chains[row.held_out, row.article_id, row.chain_key].append(row)
    for chain in chains.values():
        longest_name = max(
            (row.mention for row in chain if row.kind == "name"), key=len, default=None
        )
        assert {(row.label, row.representative) for row in chain} == {
            (chain[0].label, longest_name)
        }


def test_coreference_chains_include_titles_distant_mentions_and_organisations(
    spark, tables, word_classes
):
    training_data = tables.texts("marked_articles"), tables.texts("marked_mentions")
    resolver = CoreferenceResolver.train(*training_data, tables.tagger(), word_classes)
    filler = "Man zwompuxt den Meldelv. " * 10
    articles = examples.articles(
        spark,
        (
            "Börluver zwompuxt",
            None,
            f"Ministerin Quandaska Börluver zwompuxt. {filler}Zudem zwompuxt sie den Meldelv.",
        ),
        (
            None,
            None,
            "Er zwompuxt. Die Drempilmex Gruppe zwompuxt den Meldelv, weil sie den Meldelv zwompuxt.",
        ),
    )
    assert sorted(
        row_multiset(
            resolver.resolve(articles),
            "article_id",
            "sent_idx",
            "mention",
            "representative",
        )
    ) == [
        (1, -1, "Börluver", "Quandaska Börluver"),
        (1, 0, "Ministerin", "Quandaska Börluver"),
        (1, 0, "Quandaska Börluver", "Quandaska Börluver"),
        (1, 11, "sie", "Quandaska Börluver"),
        (2, 0, "Er", None),
        (2, 1, "Drempilmex Gruppe", "Drempilmex Gruppe"),
        (2, 1, "sie", "Drempilmex Gruppe"),
    ]
