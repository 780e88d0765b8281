"""Brute-force reference implementations of the algorithms that can't be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, count

Posting = tuple[str, int, str | None]


def string_hash(text: str) -> int:
    encoded = text.encode("utf-16-be")
    code_units = [int.from_bytes(encoded[i : i + 2]) for i in range(0, len(encoded), 2)]
    total = sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
    return (total + 2**31) % 2**32 - 2**31


def parse_published_time(published: str | None) -> datetime | None:
    if not (
        published
        and len(published) == 12
        and published.isascii()
        and published.isdigit()
    ):
        return None
    try:
        return datetime(
            int(published[:4]), *[int(published[i : i + 2]) for i in range(4, 12, 2)]
        )
    except ValueError:
        return None


def articles_by_entity(postings: Iterable[Posting]) -> dict[str, set]:
    articles = defaultdict(set)
    for entity, *article in postings:
        articles[entity].add(tuple(article))
    return articles


def entities_by_article(postings: Iterable[Posting]) -> dict[tuple, set]:
    entities = defaultdict(set)
    for entity, *article in postings:
        entities[tuple(article)].add(entity)
    return entities


def jaccard(first: set, second: set) -> Fraction:
    return Fraction(len(first & second), len(first | second))


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def shared_counts(postings: list[Posting]) -> dict[tuple[str, str], int]:
    counts = Counter(
        pair
        for entities in entities_by_article(postings).values()
        for pair in combinations(sorted(entities), 2)
    )
    return {pair: n for pair, n in counts.items() if n >= 2}


def neighbourhoods(weights: dict[tuple[str, str], int]) -> dict[str, dict[str, int]]:
    graph = defaultdict(dict)
    for (a, b), weight in weights.items():
        graph[a][b] = graph[b][a] = weight
    return graph


def pagerank(postings: list[Posting]) -> dict[str, float]:
    graph = neighbourhoods(shared_counts(postings))
    out_weight = {node: sum(weights.values()) for node, weights in graph.items()}
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(scores[src] * w / out_weight[src] for src, w in weights.items())
            for node, weights in graph.items()
        }
    return scores


def communities(postings: list[Posting]) -> Counter:
    articles = articles_by_entity(postings)
    total = len(entities_by_article(postings))
    counts = shared_counts(postings).items()
    graph = neighbourhoods(
        {
            (a, b): n
            for (a, b), n in counts
            if n * total >= 3 * len(articles[a]) * len(articles[b])
        }
    )

    def choose_label(node: str, labels: dict[str, str]) -> str:
        votes = Counter({labels[node]: max(graph[node].values())})
        for neighbour, weight in graph[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {node: node for node in graph}
    for _ in range(10):
        labels = {node: choose_label(node, labels) for node in graph}
    sizes = Counter(labels.values())
    return Counter((node, label, sizes[label]) for node, label in labels.items())


def variant_groups(postings: list[Posting]) -> Counter:
    articles = articles_by_entity(postings)
    edges = [
        (a, b)
        for a, b in shared_counts(postings)
        if jaccard(articles[a], articles[b]) >= Fraction(4, 5)
    ]
    return Counter(
        (entity, min(group, key=lambda name: (-len(name), name)), len(group))
        for entity, group in components(articles, edges).items()
    )


def story_threads(postings: list[Posting]) -> Counter:
    entity_sets = entities_by_article(
        posting for posting in postings if parse_published_time(posting[2])
    )
    published_at = {
        article: parse_published_time(article[1]) for article in entity_sets
    }
    edges = [
        (a, b)
        for a, b in combinations(entity_sets, 2)
        if abs(published_at[a] - published_at[b]) <= timedelta(minutes=4320)
        and len(entity_sets[a] & entity_sets[b]) >= 5
        and jaccard(entity_sets[a], entity_sets[b]) >= Fraction(1, 2)
    ]
    return Counter(
        (*article, *min(thread, key=lambda member: member[::-1]), len(thread))
        for article, thread in components(entity_sets, edges).items()
    )


def related_articles(postings: list[Posting]) -> set[tuple]:
    entity_sets = {
        article: entities
        for article, entities in entities_by_article(postings).items()
        if len(entities) >= 10
    }
    sorted_articles = sorted(
        entity_sets,
        key=lambda article: (article[0], article[1] is not None, article[1]),
    )
    scored_pairs = [
        (a, b, jaccard(entity_sets[a], entity_sets[b]))
        for a, b in combinations(sorted_articles, 2)
    ]
    return {
        (*a, *b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(3, 5)
    }


def propagate_labels(
    edges: Iterable[tuple[str, str]], seeds: dict[str, str]
) -> Counter:
    graph, labels, result = (
        neighbourhoods(dict.fromkeys(edges, 1)),
        dict(seeds),
        Counter(),
    )
    for iteration in count(1):
        new_labels = {}
        for token in graph.keys() - labels.keys():
            votes = Counter(
                labels[neighbour] for neighbour in graph[token] if neighbour in labels
            )
            if candidates := [
                label for label, n in votes.items() if 2 * n >= len(graph[token])
            ]:
                new_labels[token] = min(candidates)
        if not new_labels:
            return result
        labels |= new_labels
        result.update(
            (token, label, iteration, len(graph[token]))
            for token, label in new_labels.items()
        )
