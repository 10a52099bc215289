"""Small test corpora. All text is synthetic."""

import random

from tests.support import table

# Extra test corpus columns whose names deliberately collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "start",
    "size",
    "Score",
    "rank",
    "copies",
    "kept",
    "row",
    "fingerprint",
    "content",
    "item_id",
]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

SYLLABLES = {
    "aa": ["ta", "ke", "ri", "mo", "nu", "sha", "lo", "pe"],
    "bb": ["brü", "sch", "ung", "ei", "zwö", "ach", "keit", "pf"],
    "cc": ["да", "ни", "ко", "ве", "ст", "ло", "ры", "ю"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "12 34 ... 56",
    "nul\x00 inside\x00\x00 and\x1f controls\x1c",
    "no\u00a0break \u2003em\u2028line \u0085next \u3000wide",
    "ÉCOLE İstanbul ẞ 😀😀 漢字かな e\u0301",
    "it's they'll  we've 'quoted' <|endoftext|> x",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, drawing about a third of the words from a small high-frequency set."""
    syllables = SYLLABLES[lang]
    lengths = rng.choices([1, 3, 4, 5], [3, 2, 2, 2], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    extra_columns = [f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        table(spark, padded_rows, SCHEMA)
        .selectExpr("*", *extra_columns)
        .repartition(num_partitions)
    )


def with_edge_case_texts(texts: list[str]) -> dict[int, str | None]:
    """Return ``texts`` plus the edge cases, keyed by sparse, unordered IDs that include the BIGINT min and max."""
    all_texts = [*texts, *EDGE_CASE_TEXTS]
    doc_ids = [
        2**63 - 1,
        -(2**63),
        *random.Random(1).sample(range(-(10**15), 10**15), len(all_texts) - 2),
    ]
    return dict(zip(doc_ids, all_texts, strict=True))
