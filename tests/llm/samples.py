"""Small synthetic corpora for tests."""

import base64
import random
import re
import string
from collections import Counter
from pathlib import Path

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm.tokenizing import RANK_FILE_PATTERN, vocabulary_path
from tests.support import make_df

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
COLUMNS = ["doc_id", "text", "lang", "source"]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row doc_key row_id kept group size count spans fingerprint digest ids part n n_words root copy cut a.b "
    "source_id weight runs lines offset start length sequence_id slot"
).split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "the an re in on er ing tion ed ly es st or at le de que ein".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_encoder(name):
    """Return a function that encodes text to token IDs using the vocabulary's native library."""
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(vocabulary_path(name))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_prose(seed, n_words, line_words=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def make_documents(spark, rows, clashing=True):
    """Build a DataFrame from (doc_id, text, lang, source) rows, adding n_chars and optionally CLASHING_COLUMNS."""
    rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    docs = make_df(
        spark, SCHEMA, [(*row, None if row[1] is None else len(row[1])) for row in rows]
    )
    return (
        docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))
        if clashing
        else docs
    )


def as_multiset(rows):
    return Counter(tuple(row) for row in rows)


def make_edge_case_rows():
    """Return regular documents followed by every edge case that the operators must handle."""
    regular = [
        (n, generate_prose(n, 55 + 7 * n), ("en", "de")[n % 2], f"src{n % 4}")
        for n in range(24)
    ]
    return [
        *regular,
        (30, None, None, None),
        (31, "", "en", "src0"),
        (32, " \t\r\n\v\f ", "en", None),
        (33, "one", None, "src1"),
        (34, "Two words", "en", "Zürich"),
        (
            35,
            "ÉCOLE\u00a0école 😀 \u2003 ß\x00 İ 漢字\r\n\n  x, y. <|endoftext|> it's",
            "fr",
            "😀",
        ),
        (36, regular[3][1].upper(), "en", "src2"),
        (37, regular[3][1], "en", None),
        (38, regular[23][1] + " end", "de", "src3"),
        regular[5],
        regular[5],
        (6, generate_prose("same id", 80), "en", "src2"),
        (None, generate_prose("no id", 70), "en", "src1"),
        (None, None, None, None),
        (-(2**62), generate_prose("long", 30_000), "en", "src0"),
        (2**62, "ab" * 6_000, "en", "src3"),
    ]
