"""Finding and redacting credentials in texts.

Fixed patterns find credentials whose format gives them away. From a bounded sample of what
they find, grammar inference (``larder.llm.automaton``) learns one probabilistic automaton
per format, and others from ordinary long tokens and from plain numbers. Every other long token
of every text is a candidate, and is reported when a credential format explains it much better
than any ordinary one does.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.automaton import StringAutomaton, log_likelihood
from larder.operators.layout import spread
from larder.session import ensure_checkpoint_dir

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SPANS = "array<struct<kind: string, start: long, end: long>>"
FOUND = "array<struct<kind: string, start: long, end: long, value: string>>"
MAX_EXAMPLES = 1000
MAX_LENGTH = 200
MARGIN = 0.5
# Formats of tokens that are no credentials: long tokens found in texts, and numbers of any meaning.
ORDINARY = ("learned", "number")


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of the fixed patterns, leftmost first and not overlapping within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


def candidate_spans(text: str, fixed: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens that overlap no fixed span."""
    taken, at, found = sorted((start, end) for _, start, end, _ in fixed), 0, []
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append(("learned", *m.span(), m[0]))
    return found


def find_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, found): fixed spans and candidates of each text, with their values."""
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([(fixed := fixed_spans(text or "")) + candidate_spans(text or "", fixed) for text in texts],
                         dtype=object)

    scan.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return spread(docs.select("doc_id", "text")).select("doc_id", F.pandas_udf(scan, FOUND)("text").alias("found"))


def plain_numbers(count: int) -> list[str]:
    """Digit strings of 16 to 24 digits, the same in every run."""
    draw = random.Random(count)
    return ["".join(draw.choices("0123456789", k=16 + i % 9)) for i in range(count)]


def learn_formats(found: DataFrame, max_examples: int = MAX_EXAMPLES, max_length: int = MAX_LENGTH) -> dict[str, tuple]:
    """The automaton of each kind of credential and of each of ``ORDINARY``, as plain tables.

    Each is fitted on at most ``max_examples`` distinct values, chosen by hash, of at most ``max_length`` characters.
    """
    values = found.select(F.inline("found")).select("kind", "value").where(F.length("value") <= max_length).distinct()
    formats = {"number": StringAutomaton(plain_numbers(max_examples)).table()}
    for kind in KINDS:
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples).collect()
        if rows:
            formats[kind] = StringAutomaton(row["value"] for row in rows).table()
    return formats


def is_credential(token: str, formats: dict[str, tuple], margin: float = MARGIN) -> bool:
    """Whether a credential format explains the token better than all ordinary ones, by ``margin`` nats a symbol."""
    def best(ordinary: bool) -> float:
        return max((log_likelihood(table, token) for kind, table in formats.items() if (kind in ORDINARY) == ordinary), default=-1e9)

    return best(False) - best(True) > margin


def accepted(found: Column, formats: dict[str, tuple], spark) -> Column:
    """The spans to report: all fixed ones and the candidates with a credential's format, in order."""
    shared = spark.sparkContext.broadcast(formats)  # a few tables made from at most max_examples strings each

    def choose(rows: pd.Series) -> pd.Series:
        return pd.Series([in_order([(x["kind"], x["start"], x["end"]) for x in row if x["kind"] != "learned"
                                    or is_credential(x["value"], shared.value)]) for row in rows], dtype=object)

    choose.__annotations__ = {"rows": pd.Series, "return": pd.Series}
    return F.pandas_udf(choose, SPANS)(found)


def in_order(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, max_examples: int = MAX_EXAMPLES, max_length: int = MAX_LENGTH) -> DataFrame:
    """Credentials in each of ``docs`` (doc_id, text): ``doc_id`` and ``spans``.

    A span is (kind, start, end) in code points, the end exclusive, ordered by start and
    then kind. Null texts have none. Texts are read once: long tokens are kept, and the
    formats learned from them choose among the candidates. ``max_examples`` and ``max_length``
    bound what formats are learned from, not what is searched.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = find_tokens(docs).checkpoint()
    formats = learn_formats(found, max_examples, max_length)
    return found.select("doc_id", accepted(F.col("found"), formats, docs.sparkSession).alias("spans"))


def redact_secrets(docs: DataFrame, placeholder: str = "[secret]", max_examples: int = MAX_EXAMPLES,
                   max_length: int = MAX_LENGTH) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced; ``n_chars``, if there, counts the new text."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    formats = learn_formats(find_tokens(docs).checkpoint(), max_examples, max_length)
    shared = spark.sparkContext.broadcast(formats)

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        fixed = fixed_spans(text)
        spans = fixed + [x for x in candidate_spans(text, fixed) if is_credential(x[3], shared.value)]
        parts, last = [], 0
        for start, end in sorted((start, end) for _, start, end, _ in spans):
            if start >= last:
                parts += [text[last:start], placeholder]
            last = max(last, end)
        return "".join(parts) + text[last:]

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(text) for text in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    redacted = docs.mapInArrow(redact, docs.schema)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted
