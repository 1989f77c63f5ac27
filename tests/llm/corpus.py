"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# These match the operators' intermediate and output column names, to test for name collisions.
CLASHING_COLUMNS = (
    "block",
    "counts",
    "domain",
    "host",
    "ids",
    "kept",
    "label",
    "leaks",
    "license",
    "lines",
    "n_tokens",
    "n_words",
    "node",
    "passages",
    "pos",
    "remaining",
    "row",
    "score",
    "text_hash",
)

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "it's we'RE they'll ''s 'l '",
    "a b c\x1cd\x85e  \n\n f ",
    "\x00 \x00\x00 ǅ İ ß ﬁ",
    "日本語のテキスト １２３ ½ Ⅷ 🙂🙂 é́",
    "before <|endoftext|> after",
    "y" * 70_000,
    "long text " * 150_000,
]


def generate_words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    """Generate random words with a skewed distribution: a few are common and most are rare."""
    rng = random.Random(seed)
    common_words = [letters[i : i + 2] for i in range(8)]
    return [
        (
            rng.choice(common_words)
            if rng.random() < 0.3
            else "".join(rng.choices(letters, k=5))
        )
        for _ in range(count)
    ]


def text(*parts: list[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def apply_edits(words: list[str], interval: int) -> list[str]:
    """Edit every ``interval``-th word, cycling through deletion, insertion and substitution."""
    result = []
    for position, word in enumerate(words, 1):
        edits = [[f"new{position}"], [], [word, f"more{position}"]]
        result += [word] if position % interval else edits[position // interval % 3]
    return result


def documents(spark, texts, ids=None, **columns):
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and ``CLASHING_COLUMNS``."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        **{
            name: pa.array([name] * len(texts), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(2)


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
