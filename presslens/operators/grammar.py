"""Extract dependency edges, relation triples and negation scope from sentences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    exists,
    get,
    inline,
    lag,
    lit,
    log2,
    lower,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from presslens.functions.lists import invert_adjacency_lists
from presslens.operators.tokens import (
    SENTENCE_KEY,
    TOKEN_KEY,
    sentence_window,
    cumulative_sentence_window,
)
from presslens.scaling import Lookup, materialize_as_table, with_column_no_pushdown

CLAUSE_MARKS = (",", ";", ":", "–")

# German words that reverse polarity in their clause, from the verb onwards.
NEGATIONS = (
    "nicht",
    "nie",
    "niemals",
    "niemand",
    "nichts",
    "kaum",
    "selten",
    "wenn",
    "falls",
)
NEGATIVE_ARTICLES = ("kein", "keine", "keinem", "keinen", "keiner", "keines")

# German words that reverse polarity in the following phrase, and words that make that phrase non-monotone.
RESTRICTORS = ("ohne", "alle", "jede", "jedem", "jeden", "jeder", "jedes")
NON_MONOTONE = ("genau", "meisten")


def extract_dependency_edges(trees: DataFrame) -> DataFrame:
    """Return one edge per non-root token of the parse trees, from its head (`source`) to the token (`target`)."""
    words = trees.select(
        *SENTENCE_KEY, "tree", posexplode_outer("tree").alias("place", "word")
    )
    head = col("tree")[col("word.head")]
    return words.filter("word.head != place").select(
        *SENTENCE_KEY,
        head["token"].alias("source"),
        head["tok_idx"].alias("source_idx"),
        "word.relation",
        col("word.token").alias("target"),
        col("word.tok_idx").alias("target_idx"),
        "word.weight",
    )


def extract_clause_triples(trees: DataFrame, corpus: Column | None = None) -> DataFrame:
    """Extract a (`subject`, `relation`, `target`) triple for each object or oblique noun whose verb has a subject.

    A relative clause's subject is the noun it modifies, and a conjoined verb without a subject inherits its
    head's. The relation is the verb with its auxiliaries and adverbs, followed by the target's prepositions.
    `tok_idx` is the target's position, `confidence` is the product of the two edge weights, and `support`
    counts identical triples in the same `corpus`.
    """
    tree, subjects = col("tree"), col("subjects")

    def join_tokens(indices: Column) -> Column:
        return array_join(transform(indices, lambda idx: tree[idx]["token"]), " ")

    def build_triple(target_idx: Column) -> Column:
        word = tree[target_idx]
        verb_idx = tree[target_idx]["head"]
        verb = tree[verb_idx]
        is_relative = tree[verb_idx]["relation"] == "acl"
        inherited_subject = when(verb["relation"] == "conj", subjects[verb["head"]])
        subject_idx = when(is_relative, verb["head"]).otherwise(
            coalesce(subjects[verb_idx], inherited_subject)
        )
        subject_edge = tree[when(is_relative, verb_idx).otherwise(subject_idx)]
        return struct(
            word["tok_idx"].alias("tok_idx"),
            join_tokens(col("phrases")[subject_idx]).alias("subject"),
            join_tokens(
                concat(col("predicates")[verb_idx], _dependents(target_idx, "case"))
            ).alias("relation"),
            join_tokens(col("phrases")[target_idx]).alias("target"),
            (word["weight"] * subject_edge["weight"]).alias("confidence"),
        )

    target_indices = F.filter(
        sequence(lit(0), size(tree) - 1), lambda idx: _is_target(tree[idx])
    )
    candidates = _with_constituents(
        with_column_no_pushdown(trees, "tree", tree).filter(exists(tree, _is_target))
    ).select(
        *SENTENCE_KEY,
        inline(transform(target_indices, build_triple)),
        (lit(0) if corpus is None else corpus).alias("corpus"),
    )
    # Materialize as Parquet, which stores these strings in a fraction of the disk space of a checkpoint.
    triples = materialize_as_table(candidates.filter("subject is not null"))
    triple_key = ["corpus", "subject", "relation", "target"]
    duplicate_counts = (
        triples.groupBy(*triple_key)
        .agg(count("*").alias("support"))
        .filter("support > 1")
    )
    with_support = (
        Lookup(duplicate_counts)
        .onto(triples, *triple_key, how="left")
        .fillna({"support": 1})
    )
    return with_support.select(
        *TOKEN_KEY, "subject", "relation", "target", "confidence", "support"
    )


def with_inference_polarity(tagged_tokens: DataFrame) -> DataFrame:
    """Compute each token's natural logic `polarity` from its `tag` and the surrounding words.

    A true sentence stays true if an "up" word is replaced by a more general one, or a "down" word by a more
    specific one. Neither holds for a "flat" word. Two reversals cancel out, and no word affects itself.
    A clause starts at a conjunction or clause punctuation. A phrase extends to the end of the next run of nouns.
    """
    word = lower("token")
    tag = coalesce("tag", lit(""))
    is_clause_start = (tag == "CONJ") | col("token").isin(*CLAUSE_MARKS)
    is_noun = tag.isin("NOUN", "PROPN")

    def follows(condition: Column) -> Column:
        return lag(condition, 1, False).over(sentence_window()) & ~is_clause_start

    flagged = tagged_tokens.withColumns(
        {
            "negates": word.isin(*NEGATIONS, *NEGATIVE_ARTICLES),
            "restricted": follows(word.isin(*RESTRICTORS)),
            "flattened": follows(word.isin(*NON_MONOTONE) | (tag == "NUM")),
            "opens_phrase": is_clause_start | (follows(is_noun) & ~is_noun),
        }
    )
    segmented = flagged.withColumns(
        {
            "clause": count_if(is_clause_start).over(cumulative_sentence_window()),
            "phrase": count_if("opens_phrase").over(cumulative_sentence_window()),
        }
    )
    clause_window, phrase_window = (
        Window.partitionBy(*SENTENCE_KEY, unit).orderBy("tok_idx")
        for unit in ("clause", "phrase")
    )
    full_clause_window = clause_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    negations = when(
        bool_or(tag.isin("VERB", "AUX")).over(clause_window),
        count_if("negates").over(full_clause_window),
    ).otherwise(count_if("negates").over(clause_window))
    reversals = (
        negations
        - col("negates").cast("int")
        + count_if("restricted").over(phrase_window)
    )
    polarity = (
        when(bool_or("flattened").over(phrase_window), "flat")
        .when(reversals % 2 == 1, "down")
        .otherwise("up")
    )
    return segmented.select(*TOKEN_KEY, "token", polarity.alias("polarity"))


def _is_target(word: Column) -> Column:
    return word["relation"].isin("obj", "obl")


def _dependents(head_idx: Column, *relations: str) -> Column:
    return F.filter(
        col("dependents")[head_idx],
        lambda idx: col("tree")[idx]["relation"].isin(*relations),
    )


def _with_constituents(trees: DataFrame) -> DataFrame:
    """Add arrays with the tree indices of each token's `dependents`, `phrases`, `subjects` and `predicates`.

    These are precomputed once per sentence to avoid scanning the tree for every triple.
    """
    tree = col("tree")

    def get_phrase_heads(path: Column, token_idx: Column) -> Column:
        edges = F.filter(path, lambda idx: tree[idx]["relation"] != "case")
        return array_append(transform(edges, lambda idx: tree[idx]["head"]), token_idx)

    def get_predicate_indices(_: Column, token_idx: Column) -> Column:
        return sort_array(
            array_append(_dependents(token_idx, "aux", "advmod"), token_idx)
        )

    constituents = {
        "dependents": invert_adjacency_lists(
            transform(tree, lambda word: array(word["head"]))
        ),
        "phrases": invert_adjacency_lists(
            transform(_ancestor_paths(tree), get_phrase_heads)
        ),
        "subjects": transform(
            tree, lambda _, token_idx: get(_dependents(token_idx, "nsubj"), 0)
        ),
        "predicates": transform(tree, get_predicate_indices),
    }
    for name, expr in constituents.items():
        trees = with_column_no_pushdown(trees, name, expr)
    return trees


def _ancestor_paths(tree: Column) -> Column:
    """Return each token's path towards the root, stopping at the first punctuation or relative clause edge.

    Each edge is represented by the index of its dependent. Pointer jumping doubles the path length on each
    pass, so the number of passes is logarithmic.
    """

    def init_path(word: Column, token_idx: Column) -> Column:
        is_traversable = (word["head"] != token_idx) & ~word["relation"].isin(
            "punct", "acl"
        )
        return when(is_traversable, array(token_idx)).otherwise(
            array().cast("array<int>")
        )

    def double_paths(paths: Column, _: Column) -> Column:
        def extend_path(path: Column) -> Column:
            ancestor_idx = tree[element_at(path, -1)]["head"]
            return when(size(path) > 0, concat(path, paths[ancestor_idx])).otherwise(
                path
            )

        return transform(paths, extend_path)

    passes = array_repeat(lit(0), ceil(log2(size(tree))).cast("int"))
    return aggregate(passes, transform(tree, init_path), double_paths)
