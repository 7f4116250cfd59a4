"""Repair of conversation structure by a grammar-compressed dynamic program.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Turns can be kept, given another role,
deleted, or inserted with an empty text, each at a price; the cheapest edits
are wanted.

A turn matters to the search only by its role and its fault, so a conversation
is a word over sixteen symbols, and conversations share most of their parts.
Re-Pair names the most frequent pairs of neighbours by new symbols, again and
again. For each such rule one min-plus matrix holds the cheapest way from
every state of the turn order to every other, with the edits as a rope of the
parts' ropes. Matrices are evaluated once, from short rules to long ones; a
conversation then is a product of the few matrices its word is left with.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.store import stored

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# States of the turn order: nothing yet, after the system's, a user's and an assistant's turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
COMPLETE = (START, AFTER_ASSISTANT)
NEXT_TURN = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}

# A turn's symbol is the letter numbered 4 * role + fault.
SYSTEM, USER, ASSISTANT, OTHER = ROLES = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = FAULTS = range(4)
KEPT = {SYSTEM: [(START, AFTER_SYSTEM)], USER: [(START, AFTER_USER), (AFTER_SYSTEM, AFTER_USER), (AFTER_ASSISTANT, AFTER_USER)],
        ASSISTANT: [(AFTER_USER, AFTER_ASSISTANT)], OTHER: []}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

# A conversation is encoded in blocks of at most 2 ** BLOCK_BITS turns, so a very long one is spread over tasks.
BLOCK_BITS = 10
# Each round of Re-Pair names pairs that share no symbol; ten rounds can turn a whole block into one symbol.
ROUNDS = 10
FIRST_RULE = 0x4E00
OUTPUT_ROWS = 200


class Part(NamedTuple):
    """What a stretch of turns amounts to: its outer roles, its faults and the cheapest edits between all states."""

    first: int
    last: int
    illegal: int
    faults: tuple[int, int, int]
    ways: dict


def _letters(rope) -> str:
    """The edits of a rope: a text, or a pair of ropes."""
    out, rest = [], [rope]
    while rest:
        top = rest.pop()
        if isinstance(top, str):
            out.append(top)
        else:
            rest += (top[1], top[0])
    return "".join(out)


def _better(way, than) -> bool:
    """Cheaper, or as cheap with edits whose initials sort first."""
    if than is None or way[0] != than[0]:
        return than is None or way[0] < than[0]
    return _letters(way[1]) < _letters(than[1])


def _then(a: dict, b: dict) -> dict:
    """Min-plus product of two matrices, which are dicts from (state, state) to (cost, rope)."""
    out: dict = {}
    for (p, q), (cost, rope) in a.items():
        for r in STATES:
            if (q, r) in b:
                more, after = b[q, r]
                way = cost + more, (rope, after) if rope and after else rope or after
                if _better(way, out.get((p, r))):
                    out[p, r] = way
    return out


def _joined(a: Part, b: Part) -> Part:
    return Part(a.first, b.last, a.illegal + b.illegal + ((a.last, b.first) not in LEGAL),
                tuple(x + y for x, y in zip(a.faults, b.faults)), _then(a.ways, b.ways))


def _insertions() -> dict:
    one = {(p, p): (0, "") for p in STATES} | {(p, q): (INSERT_COST, INSERT) for p, q in NEXT_TURN.items()}
    return _then(one, one)


def _turn(role: int, fault: int) -> Part:
    """One turn, with the insertions that may stand before it."""
    edits = {(p, p): (DELETE_COST, DELETE) for p in STATES}
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        edits |= {(p, q): (REROLE_COST + extra, REROLE) for p, q in NEXT_TURN.items()}
        edits |= {way: (extra, KEEP) for way in KEPT[role]}
    return Part(role, role, 0, tuple(int(fault == f) for f in (BLANK, DUPLICATE, TRUNCATED)), _then(_insertions(), edits))


class Grammar:
    """Rules of Re-Pair with the value of each symbol. ``rules`` are pairs of symbols, each named by the next free symbol."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.parts = {chr(65 + 4 * role + fault): _turn(role, fault) for role in ROLES for fault in FAULTS}
        for i, (left, right) in enumerate(rules):
            self.parts[chr(FIRST_RULE + i)] = _joined(self.parts[left], self.parts[right])
        self.end = _insertions()

    def packed(self, word: str) -> str:
        for i, pair in enumerate(self.rules):
            if pair in word:
                word = word.replace(pair, chr(FIRST_RULE + i))
        return word

    def repair(self, words: tuple[str, ...]) -> tuple[int, int, int, int, int, str]:
        """Blank, repeated, truncated and ill-placed turns, cost and edits of a conversation given as its blocks' words."""
        parts = [self.parts[symbol] for word in words for symbol in self.packed(word)]
        if not parts:
            return 0, 0, 0, 0, 0, ""
        while len(parts) > 1:  # neighbours first: ropes that are compared stay as short as their parts
            parts = [_joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ways, best = _then(parts[0].ways, self.end), None
        for state in COMPLETE:
            way = ways.get((START, state))
            if way and _better(way, best):
                best = way
        return *parts[0].faults, parts[0].illegal, best[0], _letters(best[1])


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns numbered in their order: by conversation, turn (null first), role and text.

    Sorting by ranges spreads a very long conversation over tasks. Equal rows are told apart by chance.
    """
    one_space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), one_space(role_col).alias("role"),
                        one_space(text_col).alias("text"), F.rand(0).alias("chance"))
    order = ["conv", "turn", "role", "text", "chance"]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("chance")
                  .withColumn("row", F.monotonically_increasing_id()))


def _blocks(ordered: DataFrame) -> DataFrame:
    """For each conversation and block of turns its word and its turn numbers: the least, the greatest, how many differ."""
    told = F.rtrim("text", F.lit(BLANKS))
    narrow = ordered.select("conv", "row", "turn", F.substring("role", 1, 1).alias("initial"), (told == "").alias("blank"),
                            F.right(told, F.lit(1)).isin(".", "!", "?").alias("ended"),
                            F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("same"))
    firsts = narrow.groupBy("conv", "same").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    role = F.coalesce(*[F.when(F.col("initial") == letter, F.lit(number)) for letter, number in (("s", SYSTEM), ("u", USER), ("a", ASSISTANT))], F.lit(OTHER))
    fault = F.when(F.col("blank"), F.lit(BLANK)).when(F.col("first").isNull(), F.lit(DUPLICATE)).when(F.col("ended"), F.lit(SOUND)).otherwise(F.lit(TRUNCATED))
    symbol = F.char(F.lit(65) + F.lit(4) * role + fault)
    symbols = F.sort_array(F.collect_list(F.struct("row", symbol.alias("symbol"))))
    return (narrow.join(firsts, "row", "left").groupBy("conv", F.shiftright("row", BLOCK_BITS).alias("block"))
            .agg(F.array_join(F.transform(symbols, lambda s: s["symbol"]), "").alias("word"),
                 F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")))


def _pairs_of(rules: list[str]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar, seen = Grammar(rules), Counter()
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"]):
                word = grammar.packed(word)
                for pair in zip(word, word[1:]):
                    seen[pair] += n
        yield pd.DataFrame([("".join(pair), n) for pair, n in seen.items()], columns=["pair", "n"])

    return count


def fit_grammar(words: DataFrame) -> Grammar:
    """Re-Pair over all words (``word`` with its count ``n``).

    A round counts all pairs of neighbours and names the most frequent ones
    that share no symbol. It ends when no pair occurs twice. Only pairs reach
    the driver: symbols at most double with a round.
    """
    rules: list[str] = []
    for _ in range(ROUNDS):
        pairs = words.mapInPandas(_pairs_of(rules), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        found = []
        for r in pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(1000).collect():
            if not taken & set(r.pair):
                taken |= set(r.pair)
                found.append(r.pair)
        if not found:
            break
        rules += found
    return Grammar(rules)


def _repairs(grammar: Grammar):
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(100_000)(grammar.repair)
        for batch in batches:
            rows = [known(tuple(words)) for words in batch["words"]]
            done = pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])
            yield pd.concat([batch[["conv", "gaps"]].reset_index(drop=True), done], axis=1)

    return repair


def _planned(ordered: DataFrame, ids: DataFrame | None) -> DataFrame:
    blocks = stored(_blocks(ordered))
    grammar = fit_grammar(stored(blocks.groupBy("word").agg(F.count("*").alias("n"))))
    block = F.struct("block", "word", "low", "high", "turns")
    rows = blocks.select("conv", block.alias("b"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(ids.columns[0]).cast("long").alias("conv")).distinct(), allowMissingColumns=True)
    # Blocks follow the turn order, so a turn number that two blocks hold is the last of one and the first of the next.
    numbered = F.filter("b", lambda x: x["turns"] > 0)
    shared = F.filter(F.zip_with(numbered, F.slice(numbered, 2, F.size(numbered)), lambda x, y: x["high"] == y["low"]), lambda same: same)
    distinct = F.aggregate(numbered, F.lit(0).cast("long"), lambda n, x: n + x["turns"]) - F.size(shared)
    gaps = F.array_max(F.transform(numbered, lambda x: x["high"])) - F.array_min(F.transform(numbered, lambda x: x["low"])) + 1 - distinct
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list("b")).alias("b")).select(
        "conv", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.transform("b", lambda x: x["word"]).alias("words"))
    return stored(whole.mapInPandas(_repairs(grammar), "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def _next_role(last: str) -> str:
    return "assistant" if last[:1] == "u" else "user"


def _told(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, role, text) of each turn of the repaired conversations.

    A conversation arrives as its edits (row -1), followed by its turns in
    order, and leaves as (conversation, None, None), followed by its turns.
    """
    conv, edits, last = None, iter(""), ""

    def insertions():
        """Tells the inserted turns and returns the edit after them."""
        nonlocal last
        for edit in edits:
            if edit != INSERT:
                return edit
            last = _next_role(last)
            yield conv, last, ""

    for batch in batches:
        for of, row, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if row < 0:
                yield from insertions()
                conv, edits, last = of, iter(text), ""
                yield conv, None, None
                continue
            edit = yield from insertions()
            if edit != DELETE:
                last = _next_role(last) if edit == REROLE else role
                yield conv, last, text
    yield from insertions()


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    place = 0
    for conv, role, text in _told(batches):
        if role is None:
            place = 0
            continue
        yield conv, place, role, text
        place += 1


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The SHA-256 of each conversation's lines ``role:text``, read turn by turn."""
    conv, digest, between = None, None, b""
    for of, role, text in _told(batches):
        if role is None:
            if digest:
                yield conv, digest.hexdigest()
            conv, digest, between = of, hashlib.sha256(), b""
        else:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
    if digest:
        yield conv, digest.hexdigest()


def _told_as(tell, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(tell(batches), OUTPUT_ROWS):
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    return run


def _with_edits(ordered: DataFrame, plan: DataFrame) -> DataFrame:
    """Each conversation's edits and, after them, its turns, in one task a conversation."""
    edits = plan.select("conv", F.lit(-1).cast("long").alias("row"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return edits.unionByName(ordered.select("conv", "row", "role", "text")).repartition("conv").sortWithinPartitions("conv", "row")


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``conv_col``, ``turn_col`` (anew from 0), ``role_col`` and ``text_col``."""
    ordered = _ordered(turns, conv_col, turn_col, role_col, text_col)
    names = ["conv", "place", "role", "text"]
    return (_with_edits(ordered, _planned(ordered, None)).mapInArrow(_told_as(_placed, names), "conv long, place long, role string, text string")
            .toDF(conv_col, turn_col, role_col, text_col))


def repair_report(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Returns ``conv_col`` and ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit``
    (the initials of the edits in order: keep, rerole, delete, insert; of
    equally cheap repairs the one that sorts first) and ``repaired_sha256``
    (of the repaired lines ``role:text``).

    Turns are taken by number, null first, then by role and text. A null role
    or text counts as one space. Rows without a conversation form one of their
    own. A turn is blank if it holds nothing but ASCII blanks, a duplicate if
    its role and text stand earlier, else truncated unless it ends with a
    full stop, an exclamation or a question mark. Conversations of ``ids``
    (one column) without any turn count as empty and sound. Texts are read
    whole. Other columns are ignored, and empty tables give an empty result.

    Only the digest needs a conversation's turns in one task, where they are
    read one after the other; all else works on blocks of bounded size.
    """
    ordered = _ordered(turns, conv_col, turn_col, role_col, text_col)
    plan = _planned(ordered, ids)
    digests = _with_edits(ordered, plan).mapInArrow(_told_as(_digests, ["of", "repaired_sha256"]), "of long, repaired_sha256 string")
    return (plan.join(digests, F.col("conv").eqNullSafe(F.col("of")))
            .select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
