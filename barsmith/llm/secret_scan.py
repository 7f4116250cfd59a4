"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. From its parts that can match only a few
texts follow the trigrams that any match must contain, as a Boolean query. A
block of documents is indexed by the trigrams that the rules ask for, a rule's
query is answered by joining and intersecting their postings, and only the
documents left are searched with the expression itself. A rule without
mandatory trigrams searches every document. The index of a block is made, used
and dropped in one task, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce
from re import _constants as kind
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.store import null_safe, read_table


class Rule(NamedTuple):
    """A kind of secret: what it looks like, and how long the given group of a match must be at least."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
# Published forms of keys and tokens.
KEY_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + KEY_RULES

# A part of an expression is spelled out if it matches at most so many texts.
MOST_SPELLINGS = 64
BLOCK_CHARS = 4_000_000
FOUND = "array<struct<kind:string,start:long,end:long>>"


def _spellings(node) -> set[str] | None:
    """Every text that a part of an expression can match, in lower case; None if they are too many to list."""
    op, arg = node
    if op is kind.LITERAL:
        return {chr(arg).lower()}
    if op is kind.IN and all(o in (kind.LITERAL, kind.RANGE) for o, _ in arg):
        ranges = [(a, a) if o is kind.LITERAL else a for o, a in arg]
        if sum(high - low + 1 for low, high in ranges) <= MOST_SPELLINGS:
            return {chr(c).lower() for low, high in ranges for c in range(low, high + 1)}
    if op is kind.SUBPATTERN:
        return _sequence(arg[-1])
    if op is kind.BRANCH:
        each = [_sequence(branch) for branch in arg[1]]
        return set().union(*each) if None not in each else None
    if op is kind.MAX_REPEAT and tuple(arg[:2]) == (0, 1):
        once = _sequence(arg[2])
        return once and once | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    texts = {""}
    for node in nodes:
        more = _spellings(node)
        if more is None or len(texts) * len(more) > MOST_SPELLINGS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def _alternatives(texts: set[str]) -> list[frozenset[bytes]]:
    """For each text its trigrams, without sets that contain another; empty if some text has none."""
    sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in (text.encode() for text in texts)}
    return [] if frozenset() in sets else [s for s in sets if not any(other < s for other in sets)]


def _required(nodes) -> list[list[frozenset[bytes]]]:
    clauses, run = [], {""}
    for node in nodes:
        texts = _spellings(node)
        if texts is not None and len(run) * len(texts) <= MOST_SPELLINGS:
            run = {a + b for a in run for b in texts}
            continue
        clauses.append(_alternatives(run))
        run = texts if texts is not None else {""}
        op, arg = node
        if texts is None and (op is kind.SUBPATTERN or op is kind.MAX_REPEAT and arg[0] > 0):
            clauses += _required(arg[-1])
    clauses.append(_alternatives(run))
    return [c for c in clauses if c]


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What every match of an expression contains, without regard to case.

    Of each clause, at least one set of trigrams is there as a whole. No
    clause means that nothing is mandatory.
    """
    return _required(parser.parse(pattern))


def _postings(texts: list[str], trigrams: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram the numbers of the texts that hold it, ascending."""
    wanted = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint32)
    wanted[[int.from_bytes(t) for t in trigrams]] = np.arange(1, len(trigrams) + 1)
    encoded = [text.encode().lower() + b"\0\0" for text in texts]
    code = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    found = wanted[(code[:-2] << 16) | (code[1:-1] << 8) | code[2:]]
    at = np.flatnonzero(found)
    of = np.searchsorted(np.cumsum([len(e) for e in encoded]), at, side="right")
    pairs = np.unique(found[at].astype(np.int64) * len(texts) + of)
    cuts = np.searchsorted(pairs, np.arange(1, len(trigrams) + 2) * len(texts))
    return {t: pairs[a:b] % len(texts) for t, a, b in zip(trigrams, cuts, cuts[1:])}


def _candidates(query: list[list[frozenset[bytes]]], postings: dict[bytes, np.ndarray], count: int) -> np.ndarray:
    left = np.arange(count)
    for clause in query:
        either = [reduce(np.intersect1d, [postings[t] for t in trigrams]) for trigrams in clause]
        left = np.intersect1d(left, np.concatenate(either))
    return left


@cache
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(rule.pattern) for rule in rules]
    return [re.compile(rule.pattern, re.ASCII) for rule in rules], queries, sorted({t for q in queries for clause in q for s in clause for t in s})


def found_secrets(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """For each text its secrets as (start, end, kind) in code points, by start and then in the order of the rules."""
    patterns, queries, trigrams = _compiled(rules)
    postings = _postings(texts, trigrams)
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for rule, pattern, query in zip(rules, patterns, queries):
        for i in _candidates(query, postings, len(texts)):
            found[i] += [(*m.span(), rule.kind) for m in pattern.finditer(texts[i]) if len(m[rule.group]) >= rule.least]
    return [sorted(spans, key=lambda s: s[0]) for spans in found]


def _scanned(rules: tuple[Rule, ...]):
    def blocks(batch: pa.RecordBatch) -> Iterator[list[str]]:
        block, held = [], 0
        for text in batch.column(1).to_pylist():
            if block and held + len(text) > BLOCK_CHARS:
                yield block
                block, held = [], 0
            block.append(text)
            held += len(text)
        if block:
            yield block

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in own] for block in blocks(batch) for own in found_secrets(block, rules)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["id", "secrets"])

    return scan


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id_col`` and ``secrets`` (kind, start, end) of every row of ``docs``.

    Places are counted in code points, the end is exclusive. Matches of one
    rule don't overlap; those of different rules may. A match that is too
    short is dropped and what it covers is not searched again by its rule. A
    null text counts as empty, texts are searched whole, rows that repeat an
    id are scanned one by one, other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), null_safe(text_col).alias("text"))
    return rows.mapInArrow(_scanned(rules), f"id {dict(rows.dtypes)['id']}, secrets {FOUND}").toDF(id_col, "secrets")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of the base kinds every stored document holds, a digest of their places, and the places of all kinds."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select("doc_id", *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(_listed(of_kinds(*kinds)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
