"""Synthetic test corpora and simple reference implementations of the operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "size",
    "block",
    "key",
    "queue",
    "draw",
    "place",
    "section",
    "ids",
    "score",
    "start",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "cor",
        "dü",
        "el",
        "fi",
        "gra",
        "ho",
        "in",
        "ju",
        "ké",
        "lo",
        "mi",
        "nor",
        "st",
        "the",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts():
    """Return edge-case texts.

    Covers exact and near duplicates, shared passages, periodic and very long texts, unusual whitespace,
    empty strings and nulls.
    """
    passage = prose("passage", 60)
    article = prose("article", 300)
    return [
        None,
        "",
        " \t\r\n ",
        "one",
        "ONE",
        article,
        article,
        article.upper(),
        article.replace(" ", " \n\x0b"),
        article.replace(" ", "\u00a0", 40),
        *(apply_random_edits(article, seed, seed) for seed in range(1, 14, 2)),
        *(
            f"{prose(seed, seed)} {passage} {prose(-seed, 2 * seed)}"
            for seed in range(1, 25)
        ),
        "la " * 21,
        "la " * 500,
        "x" * 3000,
        "x" * 70,
        "漢字\u3000 と 😀 \x00 <|endoftext|> it's " * 12,
        f"{prose('long', 40_000)} {article} {passage} {passage}",
        None,
    ]


def make_documents_df(spark, texts, sources=("web", "books", None), ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            "en",
            sources[index % len(sources)],
            None if text is None else len(text),
        )
        for index, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
