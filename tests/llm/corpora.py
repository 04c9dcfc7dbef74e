"""Small test corpora. All text in these tests is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

# Column names that the operators use internally.
COLLIDING_NAMES = (
    "key bucket slot document draw pattern size finding label score kept node root listed words "
    "shard n_bytes count content spans digest page bitmap"
).split()


def corpus(spark, rows, **extra_columns):
    """Create a ``(doc_id, text)`` DataFrame with extra columns and a dummy per colliding name."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **extra_columns,
        **{
            name: pa.array(["decoy"] * len(rows), pa.string())
            for name in COLLIDING_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def label_table(spark, labels):
    """Create a DataFrame from ``(doc_id, label)`` tuples."""
    columns = {
        "doc_id": [row[0] for row in labels],
        "label": [row[1] for row in labels],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )


def make_random_text(seed, n_words, n_distinct=5000):
    """Generate a text of ``n_words`` random words from a vocabulary of size ``n_distinct``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def spaced_words(text):
    """Split the ASCII-lowercased text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text):
    """Tokenize the ASCII-lowercased text into runs of digits, letters and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
