"""Secret detection using regex rules and token efficiency.

A BPE vocabulary encodes human-written text as long tokens and random strings as short ones. Prose
and code average three or more characters per token; generated keys average about 1.4. Digests and
IDs are also random but are not secrets, so the test excludes them. No shuffle is required.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.buffers import iter_text_slices
from tastemill.llm.corpus import repartition_small_corpus, text_or_empty
from tastemill.llm.spans import SPAN_ARRAY_TYPE, Rule, mask_spans, to_span_lists
from tastemill.llm.tokenizing import Encode, Vocabulary

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        ASSIGNMENT_PATTERN,
        ASSIGNMENT_PATTERN,
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}"),
)
BASE_KINDS = tuple(rule.kind for rule in RULES)

# Key characters: the standard and URL-safe Base64 alphabets.
KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# Allowlist of random-looking public values: UUIDs; hex object ids and digests (MD5 to SHA-512); subresource
# integrity values; IPFS content ids; ULIDs; and plain numbers.
PUBLIC_VALUE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|(?i:(?:0x)?(?:[0-9a-f]{24}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}"
    r"|Qm[1-9A-HJ-NP-Za-km-z]{44}"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|[0-9]+"
    r")(?![A-Za-z0-9])"
)
# Labels that immediately precede a digest or an embedded file.
PUBLIC_LABEL_PATTERN = re.compile(
    r"""(?i)(?:\b(?:md5|sha-?[0-9]+|h1|checksum|digest|etag)["'\x20:=]{1,4}|;base64,)\Z"""
)
LABEL_LOOKBEHIND_CHARS = 16
# Words within a camelCase or snake_case identifier, or a path.
IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])")
# Tokenize long candidates in chunks of this many characters, since BPE merging takes quadratic time.
CHUNK_CHARS = 512


@dataclass(frozen=True)
class EfficiencyTest:
    """Flags runs of at least ``min_length`` key characters as random if they average below ``max_chars_per_token``."""

    vocabulary: Vocabulary
    min_length: int = 20
    max_chars_per_token: float = 1.9

    def rule(self) -> Rule:
        encode = self.vocabulary.load()
        run_pattern = f"{KEY_CHARACTER_PATTERN}{{{self.min_length}}}"
        return Rule(
            "random",
            f"{run_pattern}{KEY_CHARACTER_PATTERN}*",
            run_pattern,
            lambda match: self._is_random(match, encode),
        )

    def _is_random(self, match: "regex.Match", encode: Encode) -> bool:
        if PUBLIC_LABEL_PATTERN.search(
            match.string, max(0, match.start() - LABEL_LOOKBEHIND_CHARS), match.start()
        ):
            return False
        candidate = PUBLIC_VALUE_PATTERN.sub("", match[0]).strip("+/_-")
        if len(candidate) < self.min_length or _is_identifier_or_path(candidate):
            return False
        token_ids, _ = encode(
            [
                candidate[start : start + CHUNK_CHARS]
                for start in range(0, len(candidate), CHUNK_CHARS)
            ]
        )
        return len(candidate) < self.max_chars_per_token * len(token_ids)


def secret_spans(text: Column, efficiency_test: EfficiencyTest) -> Column:
    """Return spans matched by ``RULES`` and ``efficiency_test`` (kind 'random'), sorted by start, then rule order."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = (*RULES, efficiency_test.rule())
        for texts in iter_text_slices(batches):
            yield to_span_lists(
                (span for rule in rules for span in rule.find(texts)), len(texts)
            )

    return F.arrow_udf(scan, SPAN_ARRAY_TYPE)(text)


def find_secrets(docs: DataFrame, efficiency_test: EfficiencyTest) -> DataFrame:
    """Return doc_id and ``secret_spans`` for each row, scanning the full text in linear time.

    Null or empty texts have no spans. Rows are scanned independently, so null ids and duplicate
    rows are preserved. Other columns are ignored.
    """
    return repartition_small_corpus(docs.select("doc_id", "text")).select(
        "doc_id", secret_spans(text_or_empty(), efficiency_test).alias("spans")
    )


def mask_secrets(docs: DataFrame, efficiency_test: EfficiencyTest) -> DataFrame:
    """Replace each secret in the text with a placeholder. Null texts and all other columns are unchanged."""
    return docs.withColumn(
        "text",
        mask_spans(F.col("text"), secret_spans(text_or_empty(), efficiency_test)),
    )


def _is_identifier_or_path(candidate: str) -> bool:
    """Return whether ``candidate`` has multiple words covering at least 90% of its alphanumeric characters."""
    words = IDENTIFIER_WORD_PATTERN.findall(candidate)
    return len(words) > 1 and sum(map(len, words)) >= 0.9 * sum(
        map(str.isalnum, candidate)
    )
