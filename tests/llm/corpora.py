"""Small test corpora. All generated words are synthetic, including the "toxic" ones."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéñ"]
TOXIC_WORDS = ["zorch", "quazzle", "wyxish", "jozzy", "xuxxle"]

# Column names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc version row key first start end size count copies draw score kept words seed item shift "
    "set_id line removed spans wanted label fold shard target epochs is_first a.b"
).split()


class TextGenerator(random.Random):
    """Seeded generator of synthetic text."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 3)))
            for _ in range(count)
        ]

    def line(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def prose(self, n_sentences: int) -> str:
        endings = self.choices([". ", "! ", "? ", ".\n"], [6, 1, 1, 2], k=n_sentences)
        return "".join(
            self.line(self.randint(1, 18)).capitalize() + ending for ending in endings
        ).strip()

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), n_edits):
            words[index] = "x" + "".join(self.choices(_SYLLABLES, k=4))
        return " ".join(words)

    def toxic(self, n_sentences: int) -> str:
        words = self.prose(n_sentences).split(" ")
        for _ in range(3 + len(words) // 40):
            words.insert(self.randrange(len(words)), self.choice(TOXIC_WORDS))
        return " ".join(words)

    def junk(self) -> str:
        words = self.words(self.randint(30, 120))
        return self.choice(
            [
                " | ".join(words),
                "!! ".join(words).upper(),
                "### ".join(words),
                " ".join(word for word in words[:20] for _ in range(5)),
            ]
        )


def make_edge_case_documents(
    generator: TextGenerator, first_id: int = 10_000
) -> list[Document]:
    """Return documents with nulls, blanks, very long text, duplicate rows and IDs, and extreme IDs."""
    duplicate_text = generator.prose(12)
    null_id_text = generator.prose(12)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "a b 　 \U0001f642\x00 ÉCOLE",
        "x" * 3000,
    ]
    return [
        *enumerate([*texts, generator.prose(6000)], first_id),
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 20, generator.prose(12)),
        (first_id + 21, null_id_text),
        (None, null_id_text),
        (None, None),
        (-(2**63), generator.prose(5)),
        (2**63 - 1, generator.prose(5)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions and `CONFLICTING_COLUMNS` added."""
    documents = list(documents)
    ids = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    string_columns = {"text": [text for _, text in documents]} | columns
    table = pa.table(
        {"doc_id": ids}
        | {n: pa.array(v, pa.string()) for n, v in string_columns.items()}
    )
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def create_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in labels]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
