"""Tests named queries on small tables against hand-computed results, covering ties, nulls and range boundaries."""

import math
from collections import Counter
from datetime import date

import pytest

from presslens.plans.catalog import get_named_queries
from tests import examples
from tests.comparison import row_multiset

JAN_1 = "201601010000"
JAN_2 = "201601020000"
FEB_1 = "201602010000"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given rows plus the example lexicon and gazetteer."""

    def run_query(query_name: str, columns: str = "", **tables: list[tuple]) -> Counter:
        examples.write_collection(tmp_path, **tables)
        return row_multiset(
            get_named_queries()[query_name](spark, str(tmp_path)), *columns.split()
        )

    return run_query


def make_article_rows(
    *texts: str | None, title: str | None = None, published: str | None = JAN_1
) -> list[tuple]:
    return [
        (article_id, title, None, None, published, text)
        for article_id, text in enumerate(texts, 1)
    ]


def annotated(*sentences: str, first: int = 0, text_id: int = 1) -> list[tuple]:
    """Build `tagged_tokens` rows from sentences whose words have an optional `/LABEL` or `/TAG` suffix."""
    rows = []
    for sent_idx, sentence in enumerate(sentences, first):
        offset = 0
        for tok_idx, word in enumerate(sentence.split()):
            token, _, annotation = word.partition("/")
            rows.append(
                (
                    text_id,
                    sent_idx,
                    tok_idx,
                    token,
                    offset,
                    offset + len(token),
                    annotation or None,
                    annotation or None,
                )
            )
            offset += len(token) + 1
    return rows


def make_archive_rows(*articles: tuple[str | None, str]) -> list[tuple]:
    """Build posting rows from (timestamp, space-separated entities) pairs, numbering articles from 1."""
    return [
        (entity, article_id, published)
        for article_id, (published, text) in enumerate(articles, 1)
        for entity in text.split()
    ]


def test_pos_tags_fall_back_from_word_to_suffix_to_default(ask):
    training_rows = annotated(
        "Bauen/VERB Bauen/NOUN Bauen Bauen grauen/ADJ blauen/ADJ x/X x/X"
    )
    actual = ask(
        "pos_tags",
        "token tag basis",
        articles=make_article_rows("Bauen bauen en", title="x"),
        tagged_tokens=training_rows,
    )
    assert actual == Counter(
        [
            ("x", "X", "word"),
            ("Bauen", "NOUN", "word"),
            ("bauen", "ADJ", "ending"),
            ("en", "ADJ", "default"),
        ]
    )


def test_lemma_lookup_returns_min_lemma_for_lowercased_token(ask):
    forms = [
        ("lobt", "loben"),
        ("lobt", "Lob"),
        ("lobt", "Lob"),
        ("Rat", "raten"),
        ("baut", None),
        (None, "x"),
    ]
    actual = ask(
        "lemmas",
        "token lemma known",
        articles=make_article_rows("LOBT Rat baut"),
        lemma_forms=forms,
    )
    assert actual == Counter(
        [("LOBT", "Lob", True), ("Rat", "Rat", False), ("baut", "baut", False)]
    )


def test_sentiment_sums_first_fragment_and_is_clamped(ask):
    words = [("gut", 3), ("gut", 1), ("übel", -3), ("so", 0), ("na", None)]
    articles = make_article_rows(
        "gut na Gut. übel", "gut gut gut", "übel so", ".gut", None, title="übel"
    )
    actual = ask("sentiment_class", articles=articles, polarity_words=words)
    assert actual == Counter([(1, 1, 3), (2, 3, 4), (3, 2, 0), (4, 0, 2), (5, 0, 2)])


def test_chain_representative_is_earliest_longest_mention(ask):
    tokens = annotated(
        "Weiß/PERSON",
        "Uta/PERSON Weiß/PERSON und Ada/PERSON Weiß/PERSON",
        "Weiß/LOCATION",
        first=-1,
    )
    assert ask(
        "mention_chains", "label representative mentions members", tagged_tokens=tokens
    ) == Counter(
        [
            ("PERSON", "Uta Weiß", 3, "-1:0:Weiß\t0:0:Uta Weiß\t0:3:Ada Weiß"),
            ("LOCATION", "Weiß", 1, "1:0:Weiß"),
        ]
    )


def test_relations_are_directed_and_span_one_to_five_tokens(ask):
    gaps = ["lobt", "lobt", "lobt", "a b , d e", "a b c d e f", ""]
    tokens = annotated(
        *(f"Ada/PERSON {gap} Ost/LOCATION" for gap in gaps),
        "Ost/LOCATION rügt Ada/PERSON",
    )
    assert ask(
        "relation_triples", "subject relation confidence", tagged_tokens=tokens
    ) == {
        ("Ada", "lobt", 0.75): 3,
        ("Ada", "a b , d e", 0.25): 1,
        ("Ost", "rügt", 1.0): 1,
    }


def test_country_lookup_matches_exactly_and_resolves_duplicate_aliases_to_last_entry(
    ask,
):
    expected = {
        "nordisch": "Nordland",
        "Nordisch": None,
        "nordisches": None,
        "tavisch": "UntereTavia",
        "": "",
        None: None,
    }
    assert ask(
        "country_lookup", "term country", search_requests=list(enumerate(expected))
    ) == Counter(expected.items())


def test_tagged_text_postings_repeat_title_for_every_sentence(ask):
    tokens = annotated("Velmar/LOCATION", "Nordlands/LOCATION", "nichts", first=-1)
    tokens += annotated("Ada/PERSON", first=-1, text_id=2)
    assert ask(
        "tagged_text_postings", "origin entity postings", tagged_tokens=tokens
    ) == Counter(
        [
            ("title", "Velmar", 2),
            ("body", "Nordlands", 1),
            ("body", "Nordland", 1),
            ("country", "Nordland", 2),
        ]
    )


def test_column_mentions_scan_full_text_of_any_column(ask):
    rows = [(1, "Mira Weiß. a/Ost", 4), (2, "nichts", None), (3, None, 0)]
    assert ask("column_mentions", "rating mentions", rated_sentences=rows) == Counter(
        [
            (4, "Mira&&PERSON\tWeiß&&PERSON\tMira Weiß&&PERSON\tOst&&LOCATION"),
            (None, ""),
            (0, None),
        ]
    )


def test_index_diff_compares_only_articles_in_both_indexes(ask):
    lines = [f"{entity}&&1&&{JAN_1}" for entity in "ABBD"] + [
        f"A&&9&&{JAN_1}",
        "A&&2&&null",
    ]
    old_postings = make_archive_rows((JAN_1, "A B C"), (None, "B"), (JAN_2, "C"))
    actual = ask(
        "index_diff",
        "entity old_copies new_copies change",
        posting_archive=old_postings,
        posting_lines=list(enumerate(lines)),
    )
    assert actual == Counter(
        [("B", 1, 2, "recounted"), ("C", 1, 0, "removed"), ("D", 0, 1, "added")]
    )


def test_related_entities_require_two_shared_articles_and_exclude_substrings(ask):
    actual = ask(
        "related_entities",
        posting_archive=make_archive_rows(
            (None, "Ab A Y X Z"), (JAN_1, "Ab A Y X X"), (JAN_1, "Ab")
        ),
    )
    assert {row[1:] for row in actual if row[0] == "Ab"} == {
        (1, "X", 2, 2 / 3),
        (2, "Y", 2, 2 / 3),
    }
    assert {row[0] for row in actual} == {"Ab", "A", "X", "Y"}


def test_search_uses_inclusive_date_range_and_lists_ten_latest_articles(ask):
    postings = make_archive_rows(
        ("201512312359", "A"),
        (JAN_1, "A A"),
        ("201601022359", "A"),
        (None, "A"),
        *[(FEB_1, "B")] * 11,
    )
    first_day = date(2016, 1, 1)
    second_day = date(2016, 1, 2)
    requests = [
        (1, "A", None, first_day, second_day),
        (2, "A", None, second_day, first_day),
        (3, None),
        (4, "B"),
    ]
    assert ask(
        "entity_search", posting_archive=postings, search_requests=requests
    ) == Counter(
        [
            *[(1, 3, 2, f"201601022359:3,{JAN_1}:2"), (2, 0, 0, ""), (3, 0, 0, "")],
            (
                4,
                11,
                11,
                ",".join(f"{FEB_1}:{article_id}" for article_id in range(5, 15)),
            ),
        ]
    )


def test_pair_search_counts_first_term_articles_with_and_without_second_term(ask):
    postings = make_archive_rows(
        (JAN_1, "A B B"), (JAN_2, "A"), (FEB_1, "A B"), ("bald", "A B")
    )
    requests = [
        (1, "A", "B", None, date(2016, 1, 2)),
        (2, "A", "A"),
        (3, None, "B"),
        (4, "A", None),
        (5, "A", "b"),
    ]
    actual = ask(
        "entity_pair_search", posting_archive=postings, search_requests=requests
    )
    assert actual == Counter(
        [(1, 1, 1, JAN_1), (2, 3, 0, FEB_1), (3, 0, 0, None), (5, 0, 3, None)]
    )


def test_prefix_suggestions_treat_wildcards_as_literals_and_break_ties_by_name(ask):
    postings = make_archive_rows(
        (None, "Oz Or " + " ".join(f"O{n}" for n in range(9))), (JAN_1, "Oz Oz")
    )
    actual = ask(
        "prefix_suggestions",
        posting_archive=postings,
        search_requests=list(enumerate(["O", "O", "Or", "O_", ""])),
    )
    assert actual == Counter(
        [
            ("O", 1, "Oz", 2),
            *(("O", n + 2, f"O{n}", 1) for n in range(9)),
            ("Or", 1, "Or", 1),
        ]
    )


def test_snippets_include_up_to_five_tokens_per_side_within_fragment(ask):
    articles = make_article_rows("a b c d e , Mira Weiß f. Ost", title="Ost")
    terms = [(1, "Mira Weiß"), (2, "Mira"), (3, "Ost"), (4, "Ost")]
    actual = ask(
        "entity_snippets",
        "tok_idx entity left_words right_words",
        articles=articles,
        search_requests=terms,
    )
    assert actual == Counter([(6, "Mira Weiß", "b c d e ,", "f"), (0, "Ost", "", "")])


def test_keywords_are_ranked_by_tf_idf(ask):
    actual = ask(
        "article_keywords",
        posting_archive=make_archive_rows((None, "A A A G G F E D C B"), (JAN_1, "A")),
    )
    ranked = sorted(row[2:] for row in actual if row[0] == 1)
    assert [row[1] for row in ranked] == list("GBCDE")
    assert ranked[0] == (1, "G", 2, pytest.approx(2 * math.log(2)))
    assert (2, JAN_1, 1, "A", 1, 0.0) in actual


def test_timeline_weekly_total_uses_rolling_seven_day_window(ask):
    postings = make_archive_rows(
        (JAN_1, "A A"),
        (JAN_1, "B"),
        ("201601070000", "A"),
        ("201601080000", "A"),
        (None, "A"),
    )
    actual = {
        (row[1].day, *row[2:])
        for row in ask("entity_timeline", posting_archive=postings)
        if row[0] == "A"
    }
    assert actual == {(1, 2, 1, 0.5, 1), (7, 1, 1, 1.0, 2), (8, 1, 1, 1.0, 2)}


def test_previous_rank_uses_prior_calendar_month_even_outside_top_twenty(ask):
    december_entities = " ".join(f"E{rank:02}" for rank in range(1, 23))
    postings = make_archive_rows(
        ("201512010000", december_entities), (JAN_1, "E22"), ("201603010000", "E22")
    )
    actual = ask("top_entities_monthly", posting_archive=postings)
    top_twenty = [("201512", rank, f"E{rank:02}", 1, None) for rank in range(1, 21)]
    assert actual == Counter(
        [*top_twenty, ("201601", 1, "E22", 1, 22), ("201603", 1, "E22", 1, None)]
    )


def test_burst_requires_three_articles_five_times_the_mean_and_one_week_of_history(ask):
    texts_by_day = {
        "01": ["Even Under"] * 7 + ["Under"],
        "07": ["Early"] * 3,
        "08": ["Even Under New"] * 3 + ["Even Under Few"] * 2,
    }
    postings = make_archive_rows(
        *(
            (f"201601{day}0000", text)
            for day, texts in texts_by_day.items()
            for text in texts
        )
    )
    assert ask(
        "entity_bursts", "entity articles prior_articles", posting_archive=postings
    ) == Counter([("Even", 5, 7), ("New", 3, 0)])


def test_quality_report_counts_issues_per_section(ask):
    rows = [
        (1, None),
        (2, None),
        (3, " ", "S", None, JAN_1, "?/."),
        (4, "", "S", None, "201502290000", ""),
    ]
    assert ask("news_quality_report", articles=rows) == Counter(
        [(None, 2, 2, 2, 2, 2, 1), ("S", 2, 1, 1, 1, 1, 0)]
    )


def test_empty_body_audit_flags_only_null_and_empty_strings(ask):
    actual = ask(
        "empty_body_audit",
        "article_id reason",
        articles=make_article_rows(None, "", " ", "/"),
    )
    assert actual == Counter([(1, "null_body"), (2, "empty_body")])


def test_hash_collision_requires_distinct_titles(ask):
    rows = [(1, "Aa", None, None, JAN_1), (2, "BB"), (3, None), (4, ""), (5, "allein")]
    assert ask("title_hash_collisions", articles=rows) == Counter(
        [(2112, 2, 2, 2, True), (0, 2, 1, 1, False)]
    )


def test_posting_inflation_baseline_counts_each_title_once(ask):
    actual = ask(
        "posting_inflation",
        articles=make_article_rows("Velmar. . Mira", title="Velmar"),
    )
    assert actual == Counter(
        [("Velmar", 1, 3, 1, 1, 3, 5 / 3), ("Mira", 1, 0, 1, 0, 1, 1.0)]
    )


def test_genitive_audit_flags_stem_without_standalone_occurrence_as_artefact(ask):
    actual = ask(
        "false_genitive_audit",
        posting_archive=make_archive_rows(
            (None, "Paris Pari Miras Mira das da Jonas"), (JAN_1, "Mira")
        ),
    )
    assert actual == Counter(
        [("Paris", "Pari", 1, 1, 0, "artefact"), ("Miras", "Mira", 1, 2, 1, "genitive")]
    )


def test_alias_audit_counts_candidate_countries_and_hits(ask):
    actual = ask(
        "alias_usage_audit",
        articles=make_article_rows("tavischen und Velmar", "tavischen", title="Velmar"),
    )
    assert {
        ("tavisch", "UntereTavia", 2, 0, 2, 2),
        ("velmar", "Velmar", 1, 1, 0, 1),
    } <= set(actual)
    assert ("velme", "Velmar", 1, 0, 0, 0) in actual


def test_missed_demonyms_use_first_matching_suffix(ask):
    actual = ask(
        "missed_demonyms",
        articles=make_article_rows(
            "nordische tavischem tavischem tavischen", title="nordisch"
        ),
    )
    assert actual == Counter(
        [("nordische", "", "Nordland", 1, 1), ("tavischem", "em", "UntereTavia", 2, 1)]
    )


def test_lexicon_label_requires_two_votes_and_strict_majority(ask):
    tokens = annotated(
        "A/PERSON A/PERSON A B/PERSON B/PERSON B/MISC B/O C/PERSON D/O D/O"
    )
    assert ask("lexicon_from_tags", tagged_tokens=tokens) == Counter(
        [("A", "PERSON", 2, 3)]
    )


def test_lexicon_candidate_must_follow_entity_in_two_articles(ask):
    actual = ask(
        "lexicon_candidates",
        articles=make_article_rows(
            "Mira Neu, Ost Alt, Ost Alt", "Ost Neu, das Neu. Neu"
        ),
    )
    assert actual == Counter([("Neu", 2, 2, 1, 4, 0.5)])


def test_tagger_evaluation_requires_exact_span_and_label_match(ask):
    tokens = annotated("Mira/PERSON", "Ada/PERSON Weiß/PERSON", "Ost/MISC")
    assert ask("tagger_evaluation", tagged_tokens=tokens) == Counter(
        [
            ("PERSON", 2, 2, 1, 0.5, 0.5, 0.5),
            ("MISC", 1, 0, 0, None, 0.0, 0.0),
            ("LOCATION", 0, 1, 0, 0.0, None, 0.0),
        ]
    )


def test_country_coverage_counts_each_token_once_and_includes_articles_without_body(
    ask,
):
    actual = ask(
        "country_coverage",
        articles=make_article_rows("Nordisches. Nordland", None, published="bald"),
    )
    assert actual == Counter([("unknown", None, "Nordland", 1, 2, 0.5)])


def test_person_country_links_count_distinct_fragments_and_break_ties_by_name(ask):
    articles = make_article_rows(
        "Mira in Velmar , Velmar , Mira. Mira in Nordland. Velmar", title="Jonas"
    )
    actual = ask("person_country_links", articles=articles)
    assert actual == Counter(
        [("Mira", "Nordland", 1, 1, 1), ("Mira", "Velmar", 1, 1, 2)]
    )


def test_entity_sentiment_averages_fragment_sentiment_classes(ask):
    articles = make_article_rows(
        "Mira gut , Mira. Mira übel. Mira. Mira", title="Mira gut"
    )
    words = [("gut", 1), ("übel", -3)]
    assert ask("entity_sentiment", articles=articles, polarity_words=words) == Counter(
        [("Mira", "PERSON", "201601", 4, 1, 1, 1.75)]
    )


def test_context_lemmas_include_only_non_entity_verbs_and_adjectives(ask):
    actual = ask(
        "entity_context_lemmas",
        articles=make_article_rows("Mira lobt lobte neu Rat. Mira lobt alt"),
        tagged_tokens=annotated(
            "lobt/VERB lobte/VERB neu/ADJ alt/ADJ Rat/NOUN Mira/ADJ"
        ),
        lemma_forms=[("lobt", "loben"), ("lobte", "loben")],
    )
    assert actual == Counter(
        [("Mira", 1, "loben", 2), ("Mira", 2, "alt", 1), ("Mira", 3, "neu", 1)]
    )
