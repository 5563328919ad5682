"""Small test corpora. All texts are synthetic."""

import os
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, data_dir, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names of the operators' intermediate and output columns, which may collide with input columns.
CONFLICTING_COLUMNS = """
    row key content lot slice before size rows name target shard epoch position number line lines lost site n_lines
    n_removed peers kept outliers n_words id chunk shared component length start offset ids sequence_id score spans
    host path rule verdict targets vector rank _route odd.name""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te".split()


def prose(seed, count=80):
    """Generate ``count`` random, mostly unique words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, count, 12)
    )


EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (2, None, "en", "web"),
    (3, "", None, None),
    (4, " \t\r\n\x0b\x0c", "en", None),
    (5, prose(5, 60_000), None, "books"),
    (6, prose(6), "de", "web"),
    (6, prose(6), "de", "web"),
    (7, prose(1), "en", "books"),
    (-8, "Ünï\xa0cödé\x1c 😀 İß\x00x\n\n", "en", "web"),
    (None, prose(9), "en", "web"),
    (None, prose(10), "en", None),
    (None, None, None, None),
]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def documents_from_texts(spark, texts):
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def sample(table="documents", scale="sf0.01"):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer_name, texts, end_id):
    """Encode each text directly with the tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def assert_sample_matches_sql(spark, query, table, expected_sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM '{data_dir('sf0.01')}/{table}.parquet'"
    )
    actual = query(spark, data_dir("sf0.01"))
    expected = connection.sql(expected_sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
