"""Coreference resolution for the names, descriptions and pronouns in an article, trained on annotated articles.

One model detects name and description mentions, and matching names form a coreference chain. A second predicts
each name's gender. A third selects an antecedent, or none, for every description and pronoun from the most recent
names of each gender and label, with no distance limit. Article titles are treated like any other sentence.

Spark loses partitioning information once a model has been applied, so rows are repartitioned by article after
each model. The partition count is always derived from the estimated text size, passed as `size_bytes`.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    element_at,
    first,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    log2,
    lower,
    map_from_arrays,
    min_by,
    mode,
    posexplode,
    right,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from presslens.functions.labels import LOCATION, ORGANIZATION, OUTSIDE, PERSON
from presslens.functions.lists import collect_in_order
from presslens.functions.text import is_capitalised
from presslens.models.choices import (
    ChoiceModel,
    TrainingConfig,
    as_single_option,
    attribute_struct,
)
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import (
    SENTENCE_KEY,
    TITLE_IDX,
    TOKEN_KEY,
    explode_tokens,
    sentence_window,
    cumulative_sentence_window,
    extract_titles_and_sentences,
    estimate_token_bytes,
)
from presslens.operators.words import tag_in_context
from presslens.scaling import (
    materialize,
    repartition_for_expansion,
    with_column_no_pushdown,
)

NAME = "name"
DESCRIPTION = "description"
PRONOUN = "pronoun"

# German third-person pronouns, mapped to the subject pronoun that represents their gender.
PRONOUNS = {"er": "er", "ihn": "er", "ihm": "er", "sie": "sie", "es": "es"}

# The role of a name's continuation tokens. The first token uses the entity label as its role.
_INSIDE = "inside"

_ROLE_FEATURES = (
    "word",
    "word tag_before",
    "tag label",
    "tag label label_before",
    "tag label label_after",
    "tag label label_before label_after tag_before",
    "tag label tag_before tag_after",
    "tag label word_before",
    "tag label word_after",
    "tag tag_before tag_two_before",
    "tag tag_before word_two_before",
    "word label_before label_after",
    "word tag_before tag_after label_before",
    "capital ending",
    "capital short_ending tag_before",
    "capital long_ending",
    "capital label ending_before tag_before",
    "capital label ending_after tag_after",
)
_GENDER_FEATURES = (
    "label",
    "label first_word",
    "label first_end",
    "label last_word",
    "label ending",
    "label title",
)
_ANTECEDENT_FEATURES = (
    "step kind",
    "step word",
    "step word opens is_subject",
    "step kind introduces",
    "word its_gender",
    "word its_label",
    "word its_label its_gender",
    "word its_title",
    "word its_ending",
    "kind same_title",
    "kind distance its_subject",
    "kind distance its_subject is_subject opens",
    "kind names_between its_subject",
    "kind in_title",
)


@dataclass(frozen=True)
class CoreferenceResolver:
    """The role, gender and antecedent models, plus the tagger and word classes used to featurize tokens."""

    tagger: Tagger
    word_classes: DataFrame
    roles: ChoiceModel
    genders: ChoiceModel
    antecedents: ChoiceModel

    @classmethod
    def train(
        cls,
        articles: DataFrame,
        annotations: DataFrame,
        tagger: Tagger,
        word_classes: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on articles and their annotations, which have a position, `mention`, `kind`, `label` and `chain`."""
        kind, word = col("kind"), lower("mention")
        size_bytes = estimate_token_bytes(articles, "title", "body")

        def repartition_by_token(df: DataFrame) -> DataFrame:
            return repartition_for_expansion(df, *TOKEN_KEY, size_bytes=size_bytes)

        mention_tokens = annotations.select(
            "*", posexplode(split("mention", " ")).alias("offset", "part")
        )
        mention_tokens = repartition_by_token(
            mention_tokens.withColumn("tok_idx", col("tok_idx") + col("offset"))
        )
        role = (
            when(kind == PRONOUN, OUTSIDE)
            .when(kind != NAME, DESCRIPTION)
            .when(col("offset") > 0, _INSIDE)
        )
        token_annotations = mention_tokens.groupBy(*TOKEN_KEY).agg(
            F.max(struct(role.otherwise(col("label")).alias("role"), "chain")).alias(
                "mark"
            )
        )
        token_features = repartition_by_token(
            _featurize_tokens(articles, tagger, word_classes, size_bytes)
        )
        tokens = token_features.join(token_annotations, list(TOKEN_KEY), "left")
        role = when(col("mark").isNull(), OUTSIDE).otherwise(col("mark.role"))
        tokens = materialize(tokens.withColumn("role", role))

        def train_model(
            examples: DataFrame,
            target: Column,
            templates: tuple[str, ...],
            default_class: str,
        ) -> ChoiceModel:
            training_df = examples.withColumns(
                {"lot": xxhash64(*TOKEN_KEY), "answer": target}
            )
            return ChoiceModel.train(training_df, templates, default_class, config)

        role_model = train_model(
            as_single_option(tokens), col("role"), _ROLE_FEATURES, OUTSIDE
        )
        mentions = materialize(
            _build_mentions(tokens, size_bytes, F.max("mark.chain").alias("chain"))
        )
        gender = map_from_arrays(lit(list(PRONOUNS)), lit(list(PRONOUNS.values())))[
            word
        ]
        chain_gender = mode(gender, deterministic=True).over(
            Window.partitionBy("article_id", "chain")
        )
        chain_mentions = repartition_for_expansion(
            mentions.filter("chain is not null"), "article_id", size_bytes=size_bytes
        )
        names = chain_mentions.withColumn("usual", chain_gender).filter(kind == NAME)
        gender_model = train_model(
            as_single_option(names), col("usual"), _GENDER_FEATURES, "es"
        )

        with_candidates = _with_antecedent_candidates(
            mentions, gender_model, col("chain"), size_bytes
        ).filter(kind != NAME)
        is_correct = transform(
            "meanings", lambda candidate: candidate["value"].eqNullSafe(col("chain"))
        )
        antecedent_model = train_model(
            with_candidates.withColumn("right", is_correct),
            lit(""),
            _ANTECEDENT_FEATURES,
            "",
        )
        return cls(tagger, word_classes, role_model, gender_model, antecedent_model)

    def resolve(self, articles: DataFrame) -> DataFrame:
        """Return one row per `mention` of `kind` "name", "description" or "pronoun", keyed by its first token.

        Coreferent mentions in an article share a `chain_key`. Their `representative` and `label` come from the
        chain's longest name, the earliest on ties. All three columns are null for a mention outside any chain.
        """
        size_bytes = estimate_token_bytes(articles, "title", "body")
        tokens = as_single_option(
            _featurize_tokens(articles, self.tagger, self.word_classes, size_bytes)
        )
        role = self.roles.choose(articles.sparkSession, "traits", "options")["answer"]
        mentions = _build_mentions(
            with_column_no_pushdown(tokens, "role", role), size_bytes
        )
        with_candidates = _with_antecedent_candidates(
            mentions, self.genders, col("referent"), size_bytes
        )
        best_idx = self.antecedents.choose(articles.sparkSession, "traits", "options")[
            "option"
        ]
        referent = when(col("kind") == NAME, col("referent")).otherwise(
            col("meanings")[best_idx]["value"]
        )
        return with_candidates.withColumn("referent", referent).select(
            *TOKEN_KEY, "kind", "mention", "referent.*"
        )


def _featurize_tokens(
    articles: DataFrame, tagger: Tagger, word_classes: DataFrame, size_bytes: int
) -> DataFrame:
    """Return candidate mention tokens with their attributes (`traits`) and a subject-position flag (`is_subject`)."""
    sentences = repartition_for_expansion(
        extract_titles_and_sentences(articles).select(*SENTENCE_KEY, "sentence"),
        "article_id",
        size_bytes=size_bytes,
    )
    token = col("token")
    tag = col("tag")
    word = lower("token")

    def at_offset(column: Column | str, offset: int) -> Column:
        return lead(column, offset, "").over(sentence_window())

    def stem_suffix(length: int) -> Column:
        return right(rtrim(token, lit("s")), lit(length))

    context_cols = {
        "tag": tag,
        "label": col("label"),
        "word": word,
        "ending": right(token, lit(2)),
    }
    token_attrs = attribute_struct(
        word=word,
        tag=tag,
        label="label",
        capital=is_capitalised(token),
        short_ending=stem_suffix(1),
        ending=stem_suffix(3),
        long_ending=stem_suffix(5),
        tag_two_before=at_offset(tag, -2),
        word_two_before=at_offset(word, -2),
        **{
            f"{name}_before": at_offset(column, -1)
            for name, column in context_cols.items()
        },
        **{
            f"{name}_after": at_offset(column, 1)
            for name, column in context_cols.items()
        },
    )
    is_nominal = tag.isin("NOUN", "PROPN", "PRON")
    tokens = tagger.tag(
        tag_in_context(explode_tokens(sentences), word_classes)
    ).withColumns(
        {
            "traits": token_attrs,
            "joins_words": is_capitalised(at_offset(token, -1))
            & is_capitalised(at_offset(token, 1)),
            "follows_nouns": lag(is_nominal).over(sentence_window()) & ~is_nominal,
        }
    )
    with_subject_flag = tokens.withColumn(
        "is_subject", count_if("follows_nouns").over(cumulative_sentence_window()) == 0
    )
    candidate_tokens = with_subject_flag.filter(
        is_capitalised(token) | col("joins_words") | word.isin(*PRONOUNS)
    )
    return candidate_tokens.select(*TOKEN_KEY, "token", "traits", "is_subject")


def _build_mentions(
    tokens: DataFrame, size_bytes: int, *aggregates: Column
) -> DataFrame:
    """Group tokens into mentions using their `role`, adding each name's `referent`, `title` and derived `traits`."""
    role = when(lower("token").isin(*PRONOUNS), PRONOUN).otherwise(col("role"))
    mention_tokens = repartition_for_expansion(
        tokens.withColumn("role", role).filter(col("role") != OUTSIDE),
        "article_id",
        size_bytes=size_bytes,
    )
    role = col("role")
    kind = col("kind")
    words = col("words")
    prev = lag(struct("tok_idx", "role")).over(sentence_window())
    follows_name = (prev["tok_idx"] == col("tok_idx") - 1) & ~prev["role"].isin(
        DESCRIPTION, PRONOUN
    )
    with_start = mention_tokens.withColumn(
        "start", when((role == _INSIDE) & follows_name, None).otherwise(col("tok_idx"))
    )
    grouped = with_start.withColumn(
        "start", F.max("start").over(cumulative_sentence_window())
    ).groupBy(*SENTENCE_KEY, "start")
    mentions = grouped.agg(
        collect_in_order(col("token"), "tok_idx").alias("words"),
        min_by("role", "tok_idx").alias("role"),
        F.max("is_subject").alias("is_subject"),
        *aggregates,
    ).withColumnRenamed("start", "tok_idx")

    with_kind = mentions.filter(role != _INSIDE).withColumns(
        {
            "kind": when(role.isin(DESCRIPTION, PRONOUN), role).otherwise(NAME),
            "mention": array_join(words, " "),
        }
    )
    prev = lag(struct("tok_idx", "kind", "mention")).over(sentence_window())
    title = when(
        (prev["tok_idx"] == col("tok_idx") - 1) & (prev["kind"] == DESCRIPTION),
        prev["mention"],
    )
    with_chains = _with_chain_keys(
        with_kind.withColumn("title", when(kind == NAME, title))
    )

    chain_window = Window.partitionBy("article_id", "chain_key")
    longest_name = F.min(
        struct(-F.length("mention"), "sent_idx", "tok_idx", "mention", "role", "words")
    ).over(chain_window)
    with_chains = with_chains.withColumns(
        {"fullest": longest_name, "title": F.max("title").over(chain_window)}
    )
    label = col("fullest.role")
    first_word = col("fullest.words")[0]
    last_word = _stem(element_at("fullest.words", -1))
    referent = struct(
        label.alias("label"),
        "chain_key",
        col("fullest.mention").alias("representative"),
    )
    suffix_attrs = {
        "first_end": right(_stem(first_word), lit(1)),
        "ending": right(last_word, lit(3)),
    }
    name_attrs = attribute_struct(
        label=label,
        first_word=first_word,
        last_word=last_word,
        title="title",
        **suffix_attrs,
    )
    return with_chains.withColumns({"referent": referent, "traits": name_attrs}).drop(
        "fullest", "words"
    )


def _with_chain_keys(mentions: DataFrame) -> DataFrame:
    """Add a `chain_key` to each name: its text with the genitive suffix stripped.

    A bare surname uses the key of the closest preceding person with that surname, falling back to the next one.
    """
    words = col("words")
    is_name = col("kind") == NAME
    with_keys = mentions.withColumns(
        {
            "chain_key": when(is_name, _stem(col("mention"))),
            "surname": _stem(element_at(words, -1)),
        }
    )
    full_name = when((size(words) > 1) & (col("role") == PERSON), col("chain_key"))
    surname_window = Window.partitionBy("article_id", "surname").orderBy(
        "sent_idx", "tok_idx"
    )
    unbounded_window = surname_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matched_full_name = coalesce(
        last(full_name, ignorenulls=True).over(surname_window),
        first(full_name, ignorenulls=True).over(unbounded_window),
    )
    chain_key = coalesce(
        when(is_name & (size(words) == 1), matched_full_name), "chain_key"
    )
    return with_keys.withColumn("chain_key", chain_key).drop("surname")


def _with_antecedent_candidates(
    mentions: DataFrame, gender_model: ChoiceModel, referent: Column, size_bytes: int
) -> DataFrame:
    """Add each mention's `traits`, candidate `options` and their referents (`meanings`). Option 0 is no antecedent."""
    kind = col("kind")
    word = lower("mention")
    is_name = col("kind") == NAME
    gender = gender_model.choose(mentions.sparkSession, "traits", "options")["answer"]
    numbered = repartition_for_expansion(
        as_single_option(mentions).withColumn("gender", gender),
        "article_id",
        size_bytes=size_bytes,
    )
    numbered = numbered.withColumn("names", count_if(is_name).over(_article_window()))

    name_attrs = {
        "its_gender": "gender",
        "its_label": "referent.label",
        "its_title": "title",
        "its_ending": "traits.ending",
        "its_subject": "is_subject",
        "in_title": col("sent_idx") == TITLE_IDX,
    }
    name_struct = struct(
        referent.alias("value"),
        "sent_idx",
        "tok_idx",
        "names",
        "title",
        attribute_struct(**name_attrs).alias("traits"),
    )
    with_name = numbered.withColumn("name", when(is_name, name_struct))

    def latest_name(condition: Column, *partition_cols: Column) -> Column:
        return last(when(condition, col("name")), ignorenulls=True).over(
            _article_window(*partition_cols)
        )

    gender_filters = [
        col("gender") == value for value in sorted(set(PRONOUNS.values()))
    ]
    label_filters = [
        col("referent.label") == label for label in (PERSON, LOCATION, ORGANIZATION)
    ]
    next_name = lead("name").over(_article_window())
    is_adjacent = (next_name["sent_idx"] == col("sent_idx")) & (
        next_name["tok_idx"] == col("tok_idx") + 1
    )
    candidates = [
        when(is_adjacent, next_name),
        latest_name(is_name, when(is_name, col("title")).otherwise(col("mention"))),
        *(latest_name(condition) for condition in gender_filters + label_filters),
        *(
            latest_name(condition & col("is_subject"))
            for condition in gender_filters + label_filters
        ),
        *(
            latest_name(gender & label)
            for gender in gender_filters
            for label in label_filters
        ),
    ]

    def featurize_candidate(candidate: Column) -> Column:
        antecedent = candidate["name"]
        pair_attrs = {
            "step": candidate["step"],
            "distance": floor(log2(col("sent_idx") - antecedent["sent_idx"] + 1) * 1.5),
            "names_between": least(col("names") - antecedent["names"], lit(6)),
            "same_title": antecedent["title"] == col("mention"),
        }
        return attribute_struct(
            **{field: antecedent["traits"][field] for field in name_attrs}, **pair_attrs
        )

    with_candidates = with_name.withColumn("offers", array(lit(None), *candidates))
    indexed_candidates = transform(
        "offers",
        lambda antecedent, idx: struct(idx.alias("step"), antecedent.alias("name")),
    )
    with_valid_candidates = with_candidates.withColumns(
        {
            "introduces": col("offers")[1].isNotNull(),
            "offers": F.filter(
                indexed_candidates,
                lambda candidate: (candidate["step"] == 0)
                | (candidate["name"].isNotNull() & ~is_name),
            ),
        }
    )
    mention_attrs = attribute_struct(
        kind=kind,
        word=word,
        opens=col("tok_idx") == 0,
        is_subject="is_subject",
        introduces="introduces",
    )
    options = transform("offers", featurize_candidate)
    return with_valid_candidates.withColumns(
        {"traits": mention_attrs, "options": options, "meanings": col("offers.name")}
    )


def _stem(name: Column) -> Column:
    return rtrim(name, lit("s"))


def _article_window(*partition_cols: Column) -> WindowSpec:
    return Window.partitionBy("article_id", *partition_cols).orderBy(
        "sent_idx", "tok_idx"
    )
