"""Small test corpora. All texts, words and addresses are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.rows import make_df
from wagemill.sources.tables import get_table_path

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}

SYLLABLES = {
    "north": ["sk", "orn", "ul", "vik", "th", "ja", "ø"],
    "south": ["la", "mi", "zo", "pe", "ña", "tu", "ri"],
    "east": ["жи", "ва", "ло", "ст", "ня"],
}
# Names that collide with columns the operators create, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "version",
    "key",
    "row_no",
    "size",
    "count",
    "slot",
    "words",
    "draw",
    "others",
    "starts",
    "runs",
    "fingerprint",
    "kept",
    "weight",
    "item",
    "_0",
    "_1",
    "_salt",
    "a.b",
    "odd `name`",
    "N_REMOVED",
    "kept_text",
    "n_tokens",
    "n_bytes",
    "score",
    "verdict",
)


def generate_text(seed, n_words, lang="south"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def document(doc_id, text, lang="south", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(texts):
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def table(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df):
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


SHARED_TEXT = generate_text("shared", 70)
EDGE_CASE_ROWS = [
    document(-5, SHARED_TEXT),
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n\x0b\x0c"),
    document(4, "12 + 34 = 46"),
    document(
        5,
        f"{generate_text(5, 30)}\n{SHARED_TEXT}\n\n{generate_text(6, 30)}\n",
        source=None,
    ),
    document(6, generate_text(7, 60, "north"), "north", "books"),
    document(6, generate_text(7, 60, "north"), "north", "books"),
    document(7, generate_text(8, 55, "east"), None, "Books"),
    document(7, generate_text(9, 55, "east"), "east", "книги"),
    document(8, "É\u00a0É \x1c\x85 \x00 İ ΑΣ e\u0301 🚀🚀 <|endoftext|> " * 8),
    document(
        9,
        "\n".join(generate_text(seed, 400) for seed in range(100, 160))
        + " "
        + SHARED_TEXT,
    ),
    document(10, "x" * 30_000),
    document(11, "la " * 3000),
    document(2**40, SHARED_TEXT.replace(" ", "\t ")),
    document(None, f"{SHARED_TEXT} {generate_text(10, 20)}", None, None),
    dict.fromkeys(DOCUMENTS_SCHEMA),
]
