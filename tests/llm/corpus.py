"""Small test corpora. All words and texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from courtledger.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for intermediate or output columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "key row size score predicted shard position slot virtual_slot original lot priority copies "
    "label seeds words ids set_id coverage item_id record file digest column_0 _spread _metadata "
    "_n_salts col a.b"
).split()


def words(num_words: int, seed: int, alphabet: str = "abdegiklmnoprstu") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, alphabet: str = "abdegiklmnoprstu") -> str:
    return " ".join(words(num_words, seed, alphabet))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, padding with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(
        partitions
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(
    result_df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that conflicting columns are unchanged, except operator outputs in ``replaced``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    table = result_df.toArrow()
    for name in set(CONFLICTING_COLUMNS) - set(replaced):
        assert set(table[name].to_pylist()) == {f"own {name}"}


LONG_TEXT = generate_text(150_000, seed=1)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "one", "en", None),
    (5, "123 ... 456 !!!", None, "b"),
    (6, "İstanbul ÉTÉ straße 日本語 🙂 a b \x00 c", "xx", "b"),
    (7, LONG_TEXT, "en", "a"),
    (8, "x" * 600_000, "en", "b"),
    (9, generate_text(30, seed=2), "en", "a"),
    (9, generate_text(30, seed=2), "en", "a"),
    (10, generate_text(30, seed=3), "en", "b"),
    (10, generate_text(30, seed=4), "en", "b"),
    (None, generate_text(30, seed=5), "en", "a"),
    (None, None, None, None),
    (-(2**63), generate_text(30, seed=6), "en", "a"),
    (2**63 - 1, generate_text(30, seed=7), "en", "b"),
]
