"""Personal data: fixed formats, and identifiers found through the words before them.

Addresses, card and phone numbers in their usual formats are found by pattern.
They also serve as seeds: the two words before a seed form a lexical pattern
("call me", "write to"). Patterns and the tokens that follow them make up a
graph that Spark scores in rounds: a pattern is as good as the share of its
occurrences that lead to a trusted identifier, and an identifier that no format
covers is trusted as much as its best pattern. What follows a pattern of high
confidence is then personal data too, whatever its format.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from microsurvey.llm.common import load, map_texts, settled, stored
from microsurvey.operators.joins import fits

KINDS = ("email", "ip", "card", "phone")
# Runs of local-part characters or digits are consumed whole, so a long run costs one step, not one per start.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"([0-9]+)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"\S+")
# A number of digits and signs, and a further group of digits that belongs to it.
NUMBER = re.compile(r"\+?[0-9][0-9()./-]*")
GROUP = re.compile(r"(?:\)? *(?:[-/] *)?\(?|\.)[0-9]+(?!\w)")
MAX_DIGITS = 19
EDGES = "\"'()[]<>{},.;:!?"

MIN_SUPPORT = 5
MIN_CONFIDENCE = 0.8
# Up to this many patterns go to every task; more are joined.
MAX_BROADCAST_PATTERNS = 500_000
ROUNDS = 3
# Different occurrences of patterns that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def format_spans(text: str) -> list[Span]:
    """Start, end and kind of everything in a fixed format, by start and then kind."""
    found: list[Span] = []
    if "@" in text:
        found += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if m[2] and all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
                found.append((m.start(), m.end(), "ip"))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((m.start(), m.end(), "phone"))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def apart(spans: list[Span]) -> list[Span]:
    """Spans in order of their start, without those that begin within an earlier one."""
    found: list[Span] = []
    for span in spans:
        if not found or span[0] >= found[-1][1]:
            found.append(span)
    return found


def joined(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-separated."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def words_before(text: str, start: int) -> str | None:
    """The two words before a span that begins a token, in lower case."""
    before = text[max(0, start - 100) : start]
    words = before.lower().split()
    return " ".join(words[-2:]) if len(words) > 1 and before[-1:].isspace() else None


def slots(text: str, patterns: frozenset[str] | dict[str, str] | None) -> list[tuple[str, int, int]]:
    """Pattern, start and end of each token that follows a known pattern, without surrounding punctuation.

    Without ``patterns`` any two words are one.
    """
    words = text.lower().split()
    if patterns is not None and not any(map(patterns.__contains__, map(" ".join, zip(words, words[1:])))):
        return []
    found, tokens = [], list(TOKEN.finditer(text))
    for a, b, c in zip(tokens, tokens[1:], tokens[2:]):
        pattern = f"{a[0]} {b[0]}".lower()
        if patterns is None or pattern in patterns:
            start = c.start() + len(c[0]) - len(c[0].lstrip(EDGES))
            found.append((pattern, start, max(start, c.start() + len(c[0].rstrip(EDGES)))))
    return found


def whole_number(text: str, start: int, end: int, starts: list[int]) -> tuple[int, int]:
    """Start and end of a token with the groups of digits that adjoin it, as in ``(0171) 555 0199``.

    Ends before the next of ``starts``, where something in a fixed format
    begins, and at the digits of the longest card number.
    """
    if not NUMBER.fullmatch(text, start, end):
        return start, end
    following = bisect_right(starts, start)
    stop = starts[following] if following < len(starts) else len(text)
    digits = len(DIGIT.findall(text, start, end))
    while (group := GROUP.match(text, end, stop)) and (digits := digits + len(DIGIT.findall(group[0]))) <= MAX_DIGITS:
        end = group.end()
    opened = text[start - 1 : start] == "(" and text.count(")", start, end) > text.count("(", start, end)
    return start - opened, end


def identifier_like(token: str) -> bool:
    """Whether a token could identify somebody: at least six characters, among them a sign or three digits."""
    return len(token) >= 6 and ("@" in token or len(DIGIT.findall(token)) >= 3)


def learn_patterns(
    documents: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    rounds: int = ROUNDS,
) -> dict[str, str] | DataFrame:
    """Lexical patterns that lead to personal data with high confidence, and the kind each leads to.

    Counted over all documents. Every pattern with ``min_support`` different
    seeds is scored. More than ``MAX_BROADCAST_PATTERNS`` results are returned
    as a stored table of ``pattern`` and ``kind``.
    """
    texts = documents.select("text").where("text is not null")

    def seeds():
        return lambda text: ([(p, text[s:e], k) for s, e, k in format_spans(text) if (p := words_before(text, s))],)

    found = map_texts(texts, "found array<struct<pattern string, entity string, kind string>>", seeds).select(F.inline("found"))
    known = found.groupBy("pattern", "entity").count().groupBy("pattern").agg(F.count("*").alias("support"))
    known = stored(known.where(F.col("support") >= min_support).select("pattern"))
    few = fits(known, MAX_BROADCAST_PATTERNS)
    patterns = frozenset(r["pattern"] for r in known.collect()) if few else None
    if few and not patterns:
        return {}
    shared = documents.sparkSession.sparkContext.broadcast(patterns)

    schema = "pattern string, entity string, kind string, n long"
    fields = to_arrow_schema(T._parse_datatype_string(schema))

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counted within the task first: a frequent pattern occurs in most documents.
        patterns, counts = shared.value, Counter()

        def counted() -> pa.RecordBatch:
            columns = zip(*((*key, n) for key, n in counts.items()))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if places := slots(text, patterns):
                    base = format_spans(text)
                    starts, kinds = [s for s, _, _ in base], {s: (e, k) for s, e, k in reversed(base)}
                    for pattern, start, end in places:
                        end, kind = kinds.get(start, (end, None))
                        if not kind:
                            start, end = whole_number(text, start, end, starts)
                        entity = text[start:end]
                        counts[(pattern, entity if kind or identifier_like(entity) else None, kind)] += 1
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
        if counts:
            yield counted()

    graph = texts.mapInArrow(occurrences, schema)
    if not few:  # then every two words were counted
        graph = graph.join(known, "pattern", "left_semi")
    graph = stored(graph.groupBy("pattern", "entity", "kind").agg(F.sum("n").alias("n")))
    is_seed = F.col("kind").isNotNull()
    trust = None
    for _ in range(rounds):
        edges = graph.withColumn("trust", F.lit(0.0)) if trust is None else graph.join(trust, "entity", "left")
        trusted = F.when(is_seed, 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        scores = edges.groupBy("pattern").agg(
            (F.sum(F.col("n") * trusted) / F.sum("n")).alias("score"),
            F.max_by("kind", F.when(is_seed, F.col("n"))).alias("leads_to"),
        )
        scores = stored(scores.where(F.col("score") >= min_confidence))
        trust = graph.where(~is_seed & F.col("entity").isNotNull()).join(scores, "pattern").groupBy("entity").agg(F.max("score").alias("trust"))
    learnt = scores.where("leads_to is not null").select("pattern", F.col("leads_to").alias("kind"))
    return dict(map(tuple, learnt.collect())) if fits(learnt, MAX_BROADCAST_PATTERNS) else learnt


def find_personal_data(documents: DataFrame, patterns: dict[str, str] | DataFrame) -> DataFrame:
    """Personal data of every document's whole text, by format and by learnt pattern.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what is in a fixed
    format, ``base_spans`` lists it, and ``spans`` adds what follows a pattern
    in ``patterns`` and overlaps none of it. Offsets count code points, ends are
    exclusive. A null text holds nothing; repeated rows are answered each.
    """
    joins = isinstance(patterns, DataFrame)
    shared = documents.sparkSession.sparkContext.broadcast(None if joins else patterns)

    def start():
        patterns = shared.value

        def one(doc_id: int, text: str | None) -> tuple:
            text = text or ""
            base = format_spans(text)
            starts, reach = [s for s, _, _ in base], [0, *accumulate((e for _, e, _ in base), max)]
            more = []
            for pattern, start, end in slots(text, patterns) if joins or patterns else ():
                start, end = whole_number(text, start, end, starts)
                # None of the spans that begin before its end reaches beyond its start.
                if identifier_like(text[start:end]) and reach[bisect_left(starts, end)] <= start:
                    more.append((start, end, pattern if joins else patterns[pattern]))
            if not joins:
                more = apart(more)
            counts = Counter(kind for _, _, kind in base)
            return doc_id, *(counts[k] for k in KINDS), joined(base), more if joins else joined(in_order(base + more))

        return one

    columns = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans"
    texts = documents.select("doc_id", "text")
    if not joins:
        return map_texts(texts, f"{columns} string", start)

    # The words before each possible identifier are looked up in the table of patterns.
    possible = map_texts(texts, f"{columns} array<struct<start int, end int, pattern string>>", start)
    possible = stored(possible.withColumn("row", F.monotonically_increasing_id()))
    more = possible.select("row", F.inline("spans")).join(patterns, "pattern").groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("more"))
    rows = possible.drop("spans").join(more, "row", "left").drop("row")

    def merge():
        def one(*row) -> tuple:
            base = [(int(s), int(e), k) for k, s, e in (span.split(":") for span in row[-2].split(",") if span)]
            return *row[:-1], joined(in_order(base + apart(sorted((m["start"], m["end"], m["kind"]) for m in row[-1] or ()))))

        return one

    return map_texts(rows, f"{columns} string", merge)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    documents = load(spark, data_dir, "documents")
    found = settled(lambda: find_personal_data(documents, learn_patterns(documents)))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
