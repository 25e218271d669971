"""PII detection using regex rules and a character-level tagger trained on labelled spans.

The rules have high precision but limited recall. The tagger learns how PII appears in the corpus
and detects what the rules miss: mistyped card numbers, phone numbers without a country code, and
obfuscated email addresses. It is trained on a bounded sample, then applied to the full text of
every document within its partition. No text is shuffled.
"""

import math
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import lengths_to_offsets, to_numpy
from tastemill.llm.buffers import SLICE_BYTES, iter_text_slices
from tastemill.llm.corpus import repartition_small_corpus, text_or_empty
from tastemill.llm.spans import (
    SPAN_ARRAY_TYPE,
    SpanMatch,
    Rule,
    mask_spans,
    to_span_lists,
)
from tastemill.llm.tagger import PADDING, Span, Tagger, encode_symbols
from tastemill.llm.tagging import tagged_spans
from tastemill.operators.windows import top_k_per_group


def _digits(match: "regex.Match") -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: "regex.Match") -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _has_card_length(match: "regex.Match") -> bool:
    return 13 <= len(_digits(match)) <= 19


def _is_card_number(match: "regex.Match") -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return _has_card_length(match) and luhn_sum % 10 == 0


# (*SKIP) does not affect the results. It avoids retrying at every character of a long non-matching run.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]+\.",
    ),
    Rule(
        "ip", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", r"[0-9](\.[0-9]+){3}", _is_ip_address
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]++)++",
        r"[0-9]([\x20-]?[0-9]){12}",
        _is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES)
# The tagger cannot distinguish digits, so checksum validation would only add label noise.
LABEL_RULES = tuple(
    replace(rule, accepts=_has_card_length) if rule.kind == "card" else rule
    for rule in RULES
)
TAGGED_PREFIX = "likely_"
# A tagged span is reported only if it contains a match of the pattern for its kind.
MIN_CONTENT_PATTERNS = {
    "email": r".(@|\Wat\W).",
    "ip": r"(\d\D?){4}",
    "card": r"(\d\D?){12}",
    "phone": r"(\d\D{,2}){7}",
}

# Templates for synthetic values that augment the training windows, so the tagger generalizes beyond the labels.
# '#' is a digit, '%' one to three digits, '^' a hex digit and '*' a word. The None key holds negative examples.
VALUE_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.*@*.org",
        "*_*%@*.*.net",
        "*.%@*#.*.com",
        "* [at] * [dot] com",
        "*(at)*.org",
    ),
    "ip": ("%.%.%.%",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+% (###) ###-####",
        "+% ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
    None: (
        *(
            "%",
            "####",
            "%%%",
            "%.%",
            "%,###.##",
            "#.%.%",
            "####-##-##",
            "##.##.####",
            "##:##:##",
            "(####)",
            "% % %",
        ),
        *(
            "####-####",
            "+%",
            "*%",
            "*.*",
            "www.*.com",
            "https://*.org/*",
            "@*",
            "[*]",
            "^" * 32,
            "^" * 40,
        ),
    ),
}
TRAINING_WINDOW = 96

Excerpt = tuple[str, list[Span]]


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training data, independent of corpus size.

    About ``max_documents`` documents are sampled by a hash of their id. From these, at most
    ``max_excerpts`` short excerpts are collected per kind, plus as many from random positions.
    The tagger is trained on ``windows`` windows cropped from the excerpts.
    """

    max_documents: int = 20_000
    max_excerpts: int = 1_000
    windows: int = 16_000
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def pii_spans(
    text: Column, tagger: Tagger | None = None, rules: Sequence[Rule] = RULES
) -> Column:
    """Return spans matched by ``rules`` plus ``tagger`` spans they do not cover (as 'likely_' kinds), sorted by start."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, 2 * SLICE_BYTES):
            matches = [span for rule in rules for span in rule.find(texts)]
            if tagger:
                matches += _uncovered_tagger_spans(tagger, to_numpy(texts), matches)
            yield to_span_lists(matches, len(texts))

    return F.arrow_udf(scan, SPAN_ARRAY_TYPE)(text)


def train_tagger(
    docs: DataFrame,
    labels: Column | None = None,
    kinds: Sequence[str] = BASE_KINDS,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Tagger:
    """Train a tagger on ``labels``, a column of (kind, start, end) spans that defaults to ``LABEL_RULES`` matches.

    Training is deterministic for the same rows. Null labels are treated as empty, and spans whose kind
    is not in ``kinds`` are ignored. If there is no text, the tagger trains on ``VALUE_TEMPLATES`` only.
    """
    labels = pii_spans(text_or_empty(), rules=LABEL_RULES) if labels is None else labels
    excerpts = _sample_excerpts(docs, labels, kinds, config)
    words = [
        word
        for text, spans in excerpts
        if not spans
        for word in re.findall(r"\w+", text)
    ] or ["name"]
    tagger = Tagger.untrained(kinds, np.random.default_rng(config.seed))
    rng = random.Random(config.seed)
    synthetic_kinds = [kind for kind in kinds if kind in VALUE_TEMPLATES] + [None] * 4
    encoded = [
        (encode_symbols(text), tagger.tags_of(spans, len(text)))
        for text, spans in excerpts or [("", [])]
    ]
    windows = []
    for symbols, tags in rng.choices(encoded, k=config.windows):
        for kind in rng.choices(synthetic_kinds, k=rng.randrange(4)):
            value = _generate_synthetic_value(
                rng.choice(VALUE_TEMPLATES[kind]), words, rng
            )
            text = f" {value}{rng.choice(['', '', '.', ','])}"
            insert_index = rng.choice(
                np.flatnonzero((symbols <= ord(" ")) & (tags == 0)).tolist()
                or [len(symbols)]
            )
            new_tags = tagger.tags_of(
                [(kind, 1, 1 + len(value))] if kind else [], len(text)
            )
            symbols = np.insert(symbols, insert_index, encode_symbols(text))
            tags = np.insert(tags, insert_index, new_tags)
        windows.append(_crop(symbols, tags, rng))
    tagger.fit(*np.array(windows).transpose(1, 2, 0))
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return doc_id and the ``pii_spans`` of the full text for each row, in time linear in the text length.

    Null or empty texts have no spans. Spans depend only on the row's text and the tagger, so null
    ids and duplicate rows are preserved. Other columns are ignored.
    """
    texts = repartition_small_corpus(docs.select("doc_id", "text"))
    return texts.select("doc_id", pii_spans(text_or_empty(), tagger).alias("spans"))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace detected PII in the text column with placeholders. Null texts and other columns are unchanged."""
    return docs.withColumn(
        "text", mask_spans(F.col("text"), pii_spans(text_or_empty(), tagger))
    )


def _uncovered_tagger_spans(
    tagger: Tagger, texts: Sequence[str], rule_matches: list[SpanMatch]
) -> list[SpanMatch]:
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    is_covered = np.zeros(offsets[-1], dtype=bool)
    for row, _, start, end in rule_matches:
        is_covered[offsets[row] + start : offsets[row] + end] = True
    return [
        (row, TAGGED_PREFIX + kind, start, end)
        for row, kind, start, end in tagged_spans(tagger, texts)
        if not is_covered[offsets[row] + start : offsets[row] + end].all()
        and re.search(MIN_CONTENT_PATTERNS.get(kind, ""), texts[row][start:end])
    ]


def _sample_excerpts(
    docs: DataFrame, labels: Column, kinds: Sequence[str], config: TrainingConfig
) -> list[Excerpt]:
    """Collect an excerpt around each sampled document's first span of each kind, plus random background excerpts."""
    length = 3 * TRAINING_WINDOW // 2
    n_docs = docs.count()
    sample_modulus = max(1, -(-n_docs // config.max_documents))
    sampled_docs = docs.filter(
        F.xxhash64("doc_id", F.lit(config.seed)) % sample_modulus == 0
    )
    labelled = repartition_small_corpus(sampled_docs).select(
        text_or_empty().alias("text"), labels.alias("spans")
    )

    def make_anchor(kind: str, position: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), position.cast("int").alias("position")
        )

    def first_span_start(kind: str) -> Column:
        return F.array_min(
            F.filter("spans", lambda span: span["kind"] == kind)["start"]
        )

    in_background_sample = (
        F.hash("text") % max(1, n_docs // sample_modulus // config.max_excerpts) == 0
    )
    background_anchor = make_anchor(
        "",
        F.when(in_background_sample, F.pmod(F.xxhash64("text"), F.length("text") + 1)),
    )
    anchors = F.inline(
        F.array(
            background_anchor,
            *(make_anchor(kind, first_span_start(kind)) for kind in kinds),
        )
    )
    begin = F.greatest(F.col("position") - length // 2 + 10, F.lit(0))
    overlapping_spans = F.filter(
        "spans", lambda span: (span["end"] > begin) & (span["start"] < begin + length)
    )
    excerpts = (
        labelled.select("text", "spans", anchors)
        .filter("position IS NOT NULL")
        .withColumns(
            {
                "begin": begin,
                "text": F.substring("text", begin + 1, length),
                "spans": overlapping_spans,
            }
        )
        .distinct()
        .withColumn("draw", F.xxhash64("text", "begin", "spans"))
    )
    n_buckets = math.isqrt(config.max_excerpts)
    bucketed = excerpts.withColumn(
        "lane", F.struct("kind", F.pmod("draw", F.lit(n_buckets)))
    )
    rows = top_k_per_group(
        bucketed, "lane", ["draw"], config.max_excerpts // n_buckets, "place"
    ).collect()
    return [
        (
            row.text,
            [
                (s.kind, s.start - row.begin, s.end - row.begin)
                for s in row.spans or []
                if s.kind in kinds
            ],
        )
        for row in sorted(rows, key=lambda row: (row.kind, row.draw))
    ]


def _generate_synthetic_value(
    template: str, words: Sequence[str], rng: random.Random
) -> str:
    """Generate a value from ``template``. Digit placeholders become zeros, since the tagger cannot distinguish digits."""
    generators = {
        "#": lambda: "0",
        "%": lambda: "0" * rng.randint(1, 3),
        "^": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: rng.choice(words),
    }
    return re.sub("[#%^*]", lambda placeholder: generators[placeholder[0]](), template)


def _crop(symbols: np.ndarray, tags: np.ndarray, rng: random.Random) -> np.ndarray:
    """Crop a random window of (symbols, tags), sometimes truncated at a space to simulate a document boundary."""
    window = np.repeat(
        np.array([[PADDING], [0]], dtype=np.uint8), TRAINING_WINDOW, axis=1
    )
    start = rng.randint(0, max(0, len(symbols) - TRAINING_WINDOW))
    window[:, : len(symbols)] = np.stack([symbols, tags])[
        :, start : start + TRAINING_WINDOW
    ]
    space_indices = np.flatnonzero((window[0] == ord(" ")) & (window[1] == 0)).tolist()
    if space_indices and rng.random() < 0.2:
        boundary = rng.choice(space_indices)
        window[
            :,
            (
                slice(boundary + 1)
                if boundary < TRAINING_WINDOW // 2
                else slice(boundary, None)
            ),
        ] = [[PADDING], [0]]
    return window
