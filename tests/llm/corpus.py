"""Small test corpora. All texts, addresses, account numbers and keys are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
}

# Extra columns whose names collide with output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    score SPANS kept n_words held_out lang_pred prediction margin notices found row key keys hits node host path rule
    verdict contaminated item_ids token_ids decoded start n_tokens component_id n_shingles good draw tie odd.na`me
""".split()

BENCHMARK_QUESTION = "Which of the twelve lighthouse keepers rowed across the sound before dawn to fetch the lamp oil"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 ... !!!",
    "x",
    "One two\tTHREE",
    "one TWO three",
    "a a a a a a a a aaaaaaaaaaaaaaaaaaaaaaa ......... !!!!!!!!",
    "line one\nline one\n \n \nline two\r\nline two\n\nline one",
    "ΟΔΟΣ İstanbul Straße ÉCOLE e\u0301 \u0301 \u212a ǅ ﬁ 日本語のテキスト 👩\u200d👩\u200d👧 \U0001f9e0",
    "no\u00a0break\u2003em\u3000wide\u2028line\x85next\x1cfile\x00nul\ufeff é\u00a0 x\u2029 y",
    "it's WE'LL they're ''s 'd 3.14 1,000 ½ x²  two  spaces \n \n end. ",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "🙂 é mail a@b.example_d@e.example, x@y, ann.lee+tag@mail.example.com.",
    "192.0.2.1 256.1.1.1.1 1.2.3.4.5.6.7.8 0000000000000255.0.0.0 99999999999999999999.1.1.1 version 10.0.0.1",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111 1111 1111, 54111111111111111 isbn 4222222222222",
    "\ufeffcall +1 (202) 555-0143.\ufeff +12345678 +4222222222222 +1234567890123456 +198.51.100.200",
    "CC BY cc-by-NC; GENERAL\npublic_license. All rights, reserved! all rights réserved cc cc by by écc by cc",
    "by cc",
    "cc by",
    f"Quiz 🙂: {BENCHMARK_QUESTION.upper()}? Again: {BENCHMARK_QUESTION} {BENCHMARK_QUESTION}.",
    "twelve lighthouse keepers rowed across the sound before dawn",
    "to fetch the lamp oil; blue-HERON blue heron blue",
    "7" * 50_000,
    "z" * 50_000 + " @",
    " ".join(f"user{i}@example.com 🙂" for i in range(3000)),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a",
    "http://example.com/EN/",
    "http://example.com/en",
    "https://a.b.www.example.com/en/?q=http://x.net/es/",
    "https://notexample.com/en/1#www.example.com",
    "https://wwww.example.com/en/1",
    "http://example.com:80/en/",
    "http://example.com?/en/",
    "http://x.NET/es/\n1",
    "http://É\u212a.net/fr/é",
    "http://internet/fr/",
    "http://.net/fr/",
    "http://lucky-casino7.example.org/",
    "http://lucky-casino7.example.com/",
    "http://roads.example.org/casino/",
]


def generate_text(seed: int, n_words: int, alphabet: str = "etaoinsh") -> str:
    """Generate random words from ``alphabet``. Different alphabets simulate different languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows and IDs, extreme IDs, and empty to very long texts."""
    texts = [(text, None) for text in EDGE_CASE_TEXTS] + [
        (generate_text(0, 40_000), "aa")
    ]
    texts += [(generate_text(seed, 80), "aa") for seed in range(1, 13)]
    texts += [(generate_text(seed, 80, "ükrzäbmw"), "bb") for seed in range(13, 25)]
    documents = [
        (doc_id, text, lang, None, None) for doc_id, (text, lang) in enumerate(texts)
    ]
    documents += [
        documents[-1],
        documents[0],
        (30, generate_text(99, 60), "aa", "web", 1),
    ]
    documents += [
        (None, generate_text(98, 60), "aa", None, None),
        (None, texts[32][0], "aa", None, None),
        (None,) * 5,
    ]
    documents += [
        (-(2**63), texts[33][0] + " more", "aa", "web", -1),
        (2**63 - 1, texts[31][0], "aa", "", 0),
    ]
    labels = [
        (doc_id, int(doc_id >= len(EDGE_CASE_TEXTS)), None)
        for doc_id in range(len(texts))
    ]
    labels += [(None, 1, 0), (3, None, 1), (40, 0, 0), (40, 0, 0), (999, 1, 0)]
    benchmark = [
        (2, BENCHMARK_QUESTION),
        (2, BENCHMARK_QUESTION),
        (10, BENCHMARK_QUESTION + " today"),
        (3, "Blue heron"),
        (4, None),
        (5, "?!"),
    ]
    benchmark += [(None, "lamp oil"), (3, "line two"), (6, "heron blue"), (7, "a a a")]
    pages = [(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)]
    pages += [
        pages[6],
        (None, "http://example.com/en/", ""),
        (6, "http://other.net/es/", ""),
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
        "pages": pages,
    }


def write_corpus(
    corpus_dir: Path, extra_columns: Iterable[str] = (), **rows: list[tuple]
) -> str:
    """Write all four tables as Parquet with ``extra_columns`` appended. Tables missing from ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows.get(name, [])], schema
        )
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{corpus_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    texts = pa.array(texts, pa.string())
    doc_ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts})).coalesce(
        2
    )


def assert_rows_equal(df: DataFrame, schema: str, expected: Iterable[tuple]) -> None:
    """Assert that the leading columns of ``df`` match ``schema`` and hold exactly the expected rows, in any order."""
    dtypes = [tuple(column.split()) for column in schema.split(",")]
    assert df.dtypes[: len(dtypes)] == dtypes
    actual = Counter(tuple(row)[: len(dtypes)] for row in df.collect())
    expected = Counter(expected)
    assert (list(actual - expected), list(expected - actual)) == ([], [])
