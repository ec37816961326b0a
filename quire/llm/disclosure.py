"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Removing them is not enough when a term in the same text, such as a
user name or a place, occurs in the corpus with hardly anything but one of
them: whoever reads the term can look up the rest.

How much a term discloses is estimated from the corpus.  With ``p(e)`` the
share of documents with an entity and ``p(e|t)`` that share among documents
with the term, the term carries ``log(p(e|t) / p(e))`` of the entity's
information ``log(1 / p(e))``.  Wherever they stand in a text with the
entity, terms whose share of it exceeds a threshold are generalised to a
placeholder, and those that all but identify it are removed.  Copies of one passage count as one piece of evidence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

KINDS = ["email", "ip", "card", "phone"]
REACH = 60  # characters on each side of an entity that make up its passage
MAX_COUNTED = 300_000  # terms that a task counts before it passes them on
MIN_PASSAGES = 3  # different passages, or different texts, in which a term must go with an entity
GENERALISE, REMOVE = 0.8, 0.95  # shares of an entity's information
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_DIGIT.findall(found)) <= 15


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of personal data, by start and then kind."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _around(text: str, start: int, end: int) -> int:
    return _hash(text[max(0, start - REACH) : end + REACH])


def _terms(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Every term outside the entities, with the passage it stands in."""
    found, at, covered = [], 0, 0  # spans before `at` begin before the term's end and reach to `covered`
    hashes: dict[str, int] = {}
    for match in _TERM.finditer(text):
        start, end = match.span()
        while at < len(spans) and spans[at][1] < end:
            covered = max(covered, spans[at][2])
            at += 1
        if start >= covered:
            term = match[0].lower()
            if term not in hashes:
                hashes[term] = _hash(term)
            found.append({"term": hashes[term], "start": start, "end": end, "passage": _around(text, start, end)})
    return found


def _near(text: str, spans: list[tuple[str, int, int]], terms: list[dict]) -> list[dict]:
    """The terms in the passage of each entity."""
    starts = [term["start"] for term in terms]
    found = []
    for _, start, end in spans:
        passage, entity = _around(text, start, end), _hash(text[start:end])
        for term in terms[bisect_left(starts, start - REACH) : bisect_left(starts, end + REACH)]:
            if term["end"] <= end + REACH:
                found.append({"entity": entity, "term": term["term"], "passage": passage})
    return found


def detect(text: Column | str) -> Column:
    """``struct<spans, entities, terms, near>`` of each whole text.

    ``spans`` lists personal data as kind, start and end (code points, end
    exclusive).  Texts that have any also list each different entity, every
    term, and the terms near each entity.  NULL counts as empty.
    """
    kinds = {
        "spans": {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()},
        "entities": {"entity": pa.int64(), "passage": pa.int64()},
        "terms": {"term": pa.int64(), "start": pa.int32(), "end": pa.int32(), "passage": pa.int64()},
        "near": {"entity": pa.int64(), "term": pa.int64(), "passage": pa.int64()},
    }

    @F.arrow_udf(
        "struct<spans: array<struct<kind: string, start: int, end: int>>,"
        "entities: array<struct<entity: long, passage: long>>,"
        "terms: array<struct<term: long, start: int, end: int, passage: long>>,"
        "near: array<struct<entity: long, term: long, passage: long>>>"
    )
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: dict[str, list] = {name: [] for name in kinds}
            for value in texts:
                text = value.as_py() or ""
                own = find_entities(text)
                terms = _terms(text, own) if own else []
                entities = {_hash(text[a:b]): _around(text, a, b) for _, a, b in reversed(own)}
                found["spans"].append([{"kind": kind, "start": a, "end": b} for kind, a, b in own])
                found["entities"].append([{"entity": entity, "passage": passage} for entity, passage in entities.items()])
                found["terms"].append(terms)
                found["near"].append(_near(text, own, terms))
            columns = [pa.array(found[name], pa.list_(pa.struct(kind))) for name, kind in kinds.items()]
            yield pa.StructArray.from_arrays(columns, list(kinds))

    return run(text)


def term_frequencies(docs: DataFrame, text_col: str) -> DataFrame:
    """``term, n_term``: documents with each term, by its hash, counted in each task before the shuffle."""

    def flush(counts: Counter[str]) -> pa.RecordBatch:
        return pa.record_batch(
            {"term": pa.array([_hash(term) for term in counts], pa.int64()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(set(_TERM.findall((text or "").lower())))
            if len(counts) > MAX_COUNTED:
                yield flush(counts)
                counts.clear()
        yield flush(counts)

    counted = docs.select(text_col).mapInArrow(count, "term long, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("n_term"))


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise: float = GENERALISE, remove: float = REMOVE
) -> DataFrame:
    """Everything to sanitise in each document: ``doc, spans, terms``, one row for every row.

    ``spans`` are the entities themselves, ``terms`` all disclosing terms
    of entities in the same text, both as arrays of kind, start and end; a term's kind is ``term`` if
    it is to be generalised and ``telling_term`` if it is to be removed.  NULL
    and empty texts have neither.  Rows that repeat an id are texts of their own.
    """
    found = (
        docs.select(F.col(id_col).alias("doc"), detect(text_col).alias("found"))
        .select(F.monotonically_increasing_id().alias("row"), "doc", "found.*")
        .checkpoint()
    )
    total = F.lit(float(found.count()))
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    held = found.select("row", F.explode("entities").alias("own")).select("row", "own.entity", F.col("own.passage").alias("beside"))
    entities = held.groupBy("entity").agg(F.count("row").alias("n_entity"))
    known = F.log(total / F.col("n_entity"))
    frequencies = term_frequencies(docs, text_col).checkpoint()
    words = (
        found.select("row", F.explode("terms").alias("own"))
        .groupBy("row", "own.term")
        .agg(F.min_by("own.passage", "own.start").alias("passage"))
        .join(frequencies, "term")
    )
    # An entity of a single text has its evidence near it; a term in too many texts cannot reach the threshold.
    recurring = held.join(entities.where("n_entity > 1"), "entity")
    anywhere = (
        recurring.join(words, "row")
        .where(F.log(total / F.col("n_term")) >= generalise * known - 1e-9)
        .select("row", "entity", "term", F.xxhash64("beside", "passage").alias("passage"), F.lit(False).alias("near"))
    )
    together = anywhere.union(near.select("row", "entity", "term", "passage", F.lit(True))).checkpoint()
    pairs = (
        together.groupBy("entity", "term", "near", "passage")
        .agg(F.lit(1).alias("one"))
        .groupBy("entity", "term", "near")
        .agg(F.count("one").alias("passages"))
        .where(F.col("passages") >= MIN_PASSAGES)
        .select("entity", "term")
        .distinct()
    )
    both = together.join(pairs, ["entity", "term"], "left_semi").select("row", "entity", "term").distinct()
    carried = F.log(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    disclosing = (
        both.groupBy("entity", "term")
        .agg(F.count("row").alias("n_both"))
        .join(entities, "entity")
        .join(frequencies, "term")
        .withColumn("share", carried / F.nullif(known, F.lit(0.0)))
        .where(F.col("share") >= generalise)
        .select("entity", "term", F.when(F.col("share") >= remove, "telling_term").otherwise("term").alias("kind"))
    )
    told = both.join(disclosing, ["entity", "term"]).groupBy("row").agg(F.collect_set(F.struct("term", "kind")).alias("told"))
    places = F.transform(
        "told",
        lambda own: F.transform(
            F.filter("terms", lambda t: t["term"] == own["term"]),
            lambda t: F.struct(own["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end")),
        ),
    )
    return found.join(told, "row", "left").select(
        "doc", "spans", F.coalesce(F.array_sort(F.flatten(places)), F.slice("spans", 1, 0)).alias("terms")
    )


def sanitise(text: Column | str, spans: Column | str, terms: Column | str) -> Column:
    """The text with entities and terms replaced by their kind in brackets, telling terms removed."""

    @F.arrow_udf("string")
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *found in batches:
            clean = []
            for value, *lists in zip(texts.to_pylist(), *(column.to_pylist() for column in found)):
                parts, done = [], 0
                for span in sorted((s for own in lists for s in own or []), key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= done:
                        parts += [value[done : span["start"]], "" if span["kind"] == "telling_term" else f"[{span['kind']}]"]
                    done = max(done, span["end"])
                clean.append("".join(parts) + value[done:] if parts else value)
            yield pa.array(clean, pa.string())

    return run(text, spans, terms)
