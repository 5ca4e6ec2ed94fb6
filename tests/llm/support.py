"""Edge-case test data and pure Python reference implementations of the corpus operators."""

import itertools
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """a b block bucket component_id digest first fingerprint identity ids kept known
    lang_pred length lot metadata n_words node offset piece place predicted rejected_by root row
    score shard size stop total vector words zone odd.name""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 9), k=num_words)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=length)) for length in lengths
    )


# Synthetic test data: blank, very short, unusual and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "1234 5678 !!",
    "it's  we'll\n\n\n  don't   ",
    "ÉCOLE école ΟΔΟΣ İ é ́x 中文 👩‍👧",
    "no break line\x85next\x1cfield\x00nul 　 wide",
    "<|endoftext|> and a<|endoftext|>b",
    "a b c a b c\na b c\n\na b c\n \n# $ a b",
    "x" * 20_000,
    generate_text(0, 40_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "the same id again"),
    (None, "no id at all"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the columns that operators create."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("unrelated")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with conflicting column names."""
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def write_tables(
    output_dir: Path, texts: Sequence[tuple] = (), labels: Sequence[tuple] = ()
) -> str:
    """Write documents, labels and an empty embeddings table as Parquet and return the directory."""
    tables = {"documents": (DOCUMENTS_SCHEMA, texts), "labels": (LABELS_SCHEMA, labels)}
    for name, (schema, rows) in (
        tables | {"embeddings": (EMBEDDINGS_SCHEMA, [])}
    ).items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column of a Parquet table into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def reference_component_ids(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list:
    """Return the minimum ID in each element's connected component by checking all index pairs."""
    components = [{index} for index in range(len(ids))]
    for left, right in itertools.combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    return [
        min({ids[index] for index in component} - {None}, default=None)
        for component in components
    ]


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash of a text, one bit at a time."""
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    runs = itertools.groupby(lowered, lambda char: char in " \t\n\x0b\x0c\r")
    words = ["".join(run) for is_whitespace, run in runs if not is_whitespace]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
