"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """
    anchor best block bucket chance coded copies count cut digest ids kept key lang_pred lot n node
    n_tokens part position predicted rejected_by row rows runs score shard size slot spans target
    total weight word
""".split()

# Spread a small table across many shuffle partitions, as a large table would be.
NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ne lu ka si po de fu ba we"
) -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "one", 0),
    (3, " \t\r\n\x0b\x0c", "aa", "one", 6),
    (4, "Lone", "aa", None, 4),
    (5, generate_text(1, 120), "aa", "one", None),
    (5, generate_text(1, 120), "aa", "one", None),
    (6, generate_text(2, 90), None, "two", 1),
    (6, generate_text(3, 90), "aa", "two", 1),
    (None, generate_text(2, 90), "aa", "two", 1),
    (None, generate_text(4, 70), "aa", None, 1),
    (None, None, "aa", "two", 1),
    (-7, generate_text(5, 80, "é ñü 😀 中文 ß \x00 \x1f \u200b Ä"), "bb", "Äther", 1),
    (2**62, generate_text(6, 40_000), "aa", "one", 1),
    (8, "z" * 3000, "bb", "two", 3000),
    (9, "12 + 3.5 = ?", "aa", "two", 12),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Load ``EDGE_CASE_ROWS`` into three partitions, adding ``COLLIDING_COLUMNS`` and a dotted column."""
    df = make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).repartition(3, "text")
    return df.withColumns(
        {name: F.lit(name) for name in [*COLLIDING_COLUMNS, "dotted.name"]}
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_preserves_rows(rows: list, *output_columns: str) -> None:
    """Assert that collected rows match the edge-case documents, except in ``output_columns``."""
    assert sorted(repr(row[:5]) for row in rows) == sorted(map(repr, EDGE_CASE_ROWS))
    for name in {*COLLIDING_COLUMNS, "dotted.name"} - set(output_columns):
        assert {row[name] for row in rows} == {name}
