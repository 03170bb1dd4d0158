"""Synthetic documents for testing the corpus operators."""

from random import Random

from cabstar.session import create_small_dataframe

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_id key node blob size score spans secrets shard slot kept words ids stratum copies "
    "document component_id sequence_id decoded toxic quality place"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_text(seed, num_words=120):
    """Generate sentences of random pseudo-words. Different seeds share almost no n-grams."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_rows():
    """Return null, empty, blank, very long and non-ASCII texts, plus null and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, generate_text("long", 60_000)),
        (9005, "x" * 30_000),
        (9006, "😀 Ünḯcode 字 \x00 İΣ <|endoftext|> it's\n\n 12  "),
        (9007, generate_text("repeated")),
        (9007, generate_text("repeated")),
        (9007, generate_text("same id")),
        (None, generate_text("no id")),
        (None, None),
    ]


def documents(spark, rows):
    """Build a three-partition DataFrame from tuples of id, text and optional language."""
    full_rows = [
        (doc_id, text, *(rest or [None]), None, None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS).coalesce(3)


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'theirs' AS {name}" for name in names), "map(1, 2) AS `a.b`"
    )


def sorted_tuples(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def min_component_ids(ids, is_adjacent):
    """Return the lowest non-null id in each row's connected component, by brute force."""
    labels, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        labels.update(dict.fromkeys(component, min_id))
    return [labels[index] for index in range(len(ids))]
