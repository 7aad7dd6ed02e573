"""Small synthetic corpora and pure Python reference implementations of shared operator logic."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row rest node rank version group tie size range task number people kind value kept distance "
    "fingerprint n_words n_tokens length piece ids all repeat excerpts outcome _salt _pieces"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = [
    "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    for rng in [random.Random(0)]
    for _ in range(5000)
]


def generate_words(count, seed):
    return random.Random(seed).choices(_VOCABULARY, k=count)


def generate_prose(count, seed):
    """Generate synthetic text with about twelve words per sentence and four sentences per line."""
    rng = random.Random(seed)
    text = " ".join(
        word + rng.choices(["", ",", "."], [20, 1, 2])[0]
        for word in generate_words(count, seed)
    )
    return re.sub(
        r"\. (.)", lambda m: "." + rng.choice("   \n") + m[1].upper(), text.capitalize()
    )


def make_edge_case_documents():
    """Return documents covering null, empty and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "two  WORDS"),
        (
            6,
            "Été à Zürich, 東京 😀 Привет.\r\n\n  it's <|endoftext|> 3.14,é. \x1c\x85 x",
        ),
        (7, generate_prose(200_000, 7)),
        (8, "ab" * 3000),
        (9, "again " * 400),
        (None, generate_prose(80, 10)),
        (None, None),
        (11, generate_prose(80, 11)),
        (11, generate_prose(80, 11)),
        (12, generate_prose(80, 12)),
        (12, generate_prose(80, 13)),
        (-(2**63), generate_prose(80, 14)),
        (2**63 - 1, generate_prose(80, 15)),
    ]


def create_documents_df(spark, rows, clashing=False):
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, 3), DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b c`",
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def split_into_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def find_components(count, edges):
    """Return the connected component of each of the ``count`` nodes, as a set of nodes."""
    components = [{node} for node in range(count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
    )
