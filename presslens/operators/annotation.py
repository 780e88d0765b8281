"""Human-readable sentence annotations: words, entity words, mentions, mention chains and relations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    first,
    lag,
    lead,
    length,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from presslens.functions import text
from presslens.functions.labels import PERSON, is_recognized
from presslens.functions.lists import collect_in_order
from presslens.functions.markup import strip_markup, visible_tokens
from presslens.functions.records import format_mention
from presslens.operators.chunking import extract_mentions, names
from presslens.operators.grouping import (
    MAX_SEGMENT_ENTRIES,
    concat_ordered,
    assign_segments,
)
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import (
    SENTENCE_KEY,
    TITLE_IDX,
    TOKEN_KEY,
    sentence_window,
    estimate_token_bytes,
)
from presslens.scaling import (
    materialize_lookup,
    materialize,
    repartition_for_expansion,
    unique_column_name,
    with_group_share,
)

MAX_RELATION_TOKENS = 5


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with its visible `text` and a token count, `tokens`."""
    with_words = pages.withColumn("words", visible_tokens(col("html")))
    with_text = with_words.withColumns(
        {"text": array_join("words", " "), "tokens": array_size("words")}
    )
    return with_text.drop("html", "words")


def annotate_sentences(articles: DataFrame, tagger: Tagger) -> DataFrame:
    """Strip markup from article bodies and return the `words`, `mentions` and `title_mentions` per fragment.

    The stripped text is shuffled once, by article, with the partition count based on the text size.
    Sentences and mention lists are then combined with a union instead of a join.
    """
    stripped = articles.select(
        "article_id", "title", strip_markup(col("body")).alias("body")
    )
    repartitioned = repartition_for_expansion(
        stripped,
        "article_id",
        size_bytes=estimate_token_bytes(articles, "title", "body"),
    )
    exploded_fragments = posexplode_outer(
        concat(array("title"), text.fragments(col("body")))
    ).alias("place", "sentence")
    texts = (
        repartitioned.select("article_id", exploded_fragments)
        .withColumn("sent_idx", col("place") + TITLE_IDX)
        .drop("place")
    )
    mentions = (
        extract_mentions(texts, tagger)
        .groupBy(*SENTENCE_KEY)
        .agg(_collect_mentions().alias("mentions"))
    )

    # Stripping markup has already separated the tokens with single spaces.
    combined = texts.select(*SENTENCE_KEY, trim("sentence").alias("words")).unionByName(
        mentions, allowMissingColumns=True
    )
    mentions_first_window = Window.partitionBy("article_id").orderBy(
        "sent_idx", col("mentions").isNull()
    )
    title_mentions = first(when(col("sent_idx") == TITLE_IDX, col("mentions")))
    mention_cols = {
        "mentions": lag("mentions").over(mentions_first_window),
        "title_mentions": title_mentions.over(mentions_first_window),
    }
    annotated = combined.withColumns(mention_cols).filter(
        (col("sent_idx") != TITLE_IDX) & col("words").isNotNull()
    )
    return annotated.fillna("", list(mention_cols))


def with_mentions(
    df: DataFrame,
    tagger: Tagger,
    id_col: str,
    text_col: str,
    output_col: str = "mentions",
) -> DataFrame:
    """Add the mentions in `text_col` as tab-separated `text&&label` entries, preserving all rows and columns.

    Like titles, values are not split into sentences. Text without mentions yields an empty string; null yields null.
    IDs may be null or duplicated, because the join key combines the ID with a hash of the text.
    """
    join_key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("version"))
    lookup_col = unique_column_name(df, "found")
    texts = df.select(
        join_key.alias("article_id"),
        lit(TITLE_IDX).alias("sent_idx"),
        col(text_col).alias("sentence"),
    )
    mentions = extract_mentions(texts.dropDuplicates(["article_id"]), tagger)
    mention_lists = (
        mentions.groupBy("article_id")
        .agg(_collect_mentions().alias("listed"))
        .select(struct("*").alias(lookup_col))
    )
    joined = df.join(
        materialize_lookup(mention_lists),
        join_key == col(lookup_col)["article_id"],
        "left",
    )
    mention_list = when(
        col(text_col).isNotNull(), coalesce(col(lookup_col)["listed"], lit(""))
    )
    return joined.withColumn(output_col, mention_list).drop(lookup_col)


def collect_sentence_words(tokens: DataFrame) -> DataFrame:
    """Collect each sentence's tokens into ordered `words` and `entity_words` arrays."""
    entity_word = when(is_recognized(col("label")), col("token"))
    return tokens.groupBy(*SENTENCE_KEY).agg(
        collect_in_order(col("token"), "tok_idx").alias("words"),
        collect_in_order(entity_word, "tok_idx").alias("entity_words"),
    )


def build_sentence_text(tokens: DataFrame) -> DataFrame:
    """Concatenate each sentence's tokens into `text` and its entity words into `entity_text`."""
    return collect_sentence_words(tokens).select(
        *SENTENCE_KEY,
        text.words_to_text(col("words")).alias("text"),
        text.words_to_text(col("entity_words")).alias("entity_text"),
    )


def prepend_title_entity_words(tokens: DataFrame) -> DataFrame:
    """Prepend the title's entity words to those of each body sentence, returning `words` and `word_count`."""
    titles = collect_sentence_words(tokens.filter(col("sent_idx") == TITLE_IDX))
    title_words = materialize_lookup(
        titles.select("article_id", col("entity_words").alias("title_words"))
    )
    combined_words = text.concat_lists(col("title_words"), col("entity_words"))
    return (
        collect_sentence_words(tokens.filter(col("sent_idx") > TITLE_IDX))
        .join(title_words, "article_id", "left")
        .select(
            *SENTENCE_KEY,
            array_join(combined_words, "\t").alias("words"),
            size(combined_words).alias("word_count"),
        )
    )


def extract_keyed_names(tokens: DataFrame) -> DataFrame:
    """Extract names from labelled tokens and add a `chain_key`: the last word for people, otherwise the full name."""
    chain_key = when(col("label") == PERSON, element_at("words", -1)).otherwise(
        col("text")
    )
    return names(tokens).withColumn("chain_key", chain_key)


def mention_chains(
    tokens: DataFrame, segment_entries: int = MAX_SEGMENT_ENTRIES
) -> DataFrame:
    """Group each article's names into coreference chains by `label` and `chain_key`.

    The chain's `representative` is its longest name, with ties broken by earliest position. `members`
    lists all names in the chain with their positions.
    """
    group_cols = ["article_id", "label", "chain_key"]
    keyed_names = materialize(
        extract_keyed_names(tokens).select(*group_cols, "sent_idx", "tok_idx", "text")
    )
    entries = assign_segments(
        keyed_names, [*group_cols, "sent_idx", "tok_idx"], segment_entries
    )
    segments = entries.groupBy(*group_cols, "segment").agg(
        F.min(struct(-length("text"), "place", "text")).alias("fullest"),
        count("*").alias("mentions"),
        concat_ordered(
            concat_ws(":", "sent_idx", "tok_idx", "text"), "\t", "place"
        ).alias("members"),
    )
    return segments.groupBy(*group_cols).agg(
        F.min("fullest")["text"].alias("representative"),
        F.sum("mentions").cast("int").alias("mentions"),
        concat_ordered("members", "\t", "segment").alias("members"),
    )


def relation_triples(
    tokens: DataFrame, max_tokens: int = MAX_RELATION_TOKENS
) -> DataFrame:
    """Extract (`subject`, `relation`, `target`) triples from consecutive names 1 to `max_tokens` tokens apart.

    `confidence` is the relation's relative frequency among triples with the same subject and target.
    """
    next_tokens = array(
        *[
            lead("token", offset).over(sentence_window())
            for offset in range(1, max_tokens + 1)
        ]
    )
    with_lookahead = tokens.withColumns(
        {"place": row_number().over(sentence_window()), "ahead": next_tokens}
    )
    name_spans = names(
        with_lookahead,
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        max_by("ahead", "place").alias("ahead"),
    )
    name_pairs = name_spans.withColumns(
        {
            "target": lead("text").over(sentence_window()),
            "gap": lead("first_place").over(sentence_window()) - col("last_place") - 1,
        }
    )
    relation = array_join(F.slice("ahead", 1, col("gap")), " ")
    triples = name_pairs.filter(col("gap").between(1, max_tokens)).select(
        *TOKEN_KEY, col("text").alias("subject"), relation.alias("relation"), "target"
    )
    return with_group_share(
        triples, "confidence", "relation", among=["subject", "target"]
    )


def _collect_mentions() -> Column:
    """Aggregate a text's mentions into an ordered, tab-separated string. A token sorts before the phrase it ends."""
    mention = format_mention(col("text"), col("label"))
    return array_join(
        collect_in_order(mention, "tok_idx", col("kind") == "phrase"), "\t"
    )
