"""Scan for secrets with a trigram inverted index.

Each rule's regular expression yields a Boolean trigram query.  Texts are
indexed block by block; the postings of a query's trigrams are intersected,
and only the texts that remain are searched with the expression itself.  Rules
without a certain trigram, such as long hexadecimal strings, read every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketlake.llm.texts import slices, text_buffer
from marketlake.llm.trigrams import TrigramIndex, trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that holds the secret and the characters this must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("url_login", r"://[^\s/:@]+:([^\s/:@]+)@", 1, 3),
)

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("stop", LongType())])


def _compiled(rule: Rule) -> re.Pattern:
    """The rule's expression; a bare repeated class asks for the least length at once, which finds the same runs."""
    bare = re.fullmatch(r"\[[^\]]+\]\+", rule.pattern)
    pattern = f"{rule.pattern[:-1]}{{{rule.least},}}" if bare else rule.pattern
    return re.compile(pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, spans) for every row: kind, start and end of all matches, by start, then in the rules' order.

    Positions are code points, ends exclusive.  Matches of one rule are the
    leftmost that don't overlap; those whose secret is too short are left out.
    Null and empty texts have no spans.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, _compiled(rule), trigram_query(rule.pattern)) for rule in rules]
        index = TrigramIndex({t for *_, query in compiled for one in query or [] for t in one})
        for part in slices(batches, "text"):
            index.load(*text_buffer(part.column("text")))
            texts = part.column("text").to_pylist()
            found: list[list] = [[] for _ in texts]
            for turn, (rule, pattern, query) in enumerate(compiled):
                for i in range(len(texts)) if query is None else index.rows(query):
                    for m in pattern.finditer(texts[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), turn, m.end()))
            spans = [[{"kind": rules[turn].kind, "start": start, "stop": stop} for start, turn, stop in sorted(each)] for each in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, kind)], ["id", "spans"])

    found = rows.mapInArrow(scan, StructType([rows.schema["id"], StructField("spans", ArrayType(SPAN))]))
    return found.withColumnRenamed("id", id_col)
