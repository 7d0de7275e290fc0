"""Removal of personal data and of terms that give it away."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import boxed, settled, unboxed

KINDS = ("email", "ip", "card", "phone")
#: The kind of spans that hold a term which gives personal data away.
TERM = "term"

#: Bits of the filter that tells tasks which terms to look for; it bounds what they are sent.
FILTER_BITS = 2**23

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can't begin inside a run of digits, since it could begin earlier
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_TOKEN = re.compile(r"[^\W_]+")


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """E-mail and IP addresses, payment card and phone numbers: (kind, start, end) by kind, then place."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        # the name before the sign reaches back to the first character that can't belong to it
        before = text[free : match.start()]
        start = free + len(before.rstrip(_LOCAL))
        if start < match.start():
            found.append(("email", start, match.end()))
            free = match.end()
        else:
            free = match.start() + 1
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entities(kind: str, value: str) -> set[str]:
    """What a found value names: itself, and the owner, domain, network or block of numbers behind it."""
    value = value.lower()
    if kind == "email":
        name, domain = value.split("@")
        return {value, f"{name}@", f"@{domain}"}
    if kind == "ip":
        return {value, value.rpartition(".")[0] + "."}
    digits = "".join(filter(str.isdigit, value))
    # the last digits tell subscribers apart; a card's first six name its issuer
    return {digits, digits[:6] + "-" if kind == "card" else digits[:-4] + "-"}


def find_disclosures(
    documents: DataFrame, reach: int = 5, doubt: float = 0.2, remove_bits: float = 1.0, generalise_bits: float = 2.0
) -> DataFrame:
    """Find personal data and, by corpus statistics, the terms that reveal it.

    An entity is one e-mail address, number and so on, and also what several of
    them share: an owner's name at any provider, a domain, a network, a block of
    numbers (:func:`entities`). So values that are mentioned once or twice add
    to common evidence. A term (a word of three letters or more) near an entity
    lowers the information that it takes to name the entity from its
    self-information to ``log2(documents with the term / documents with the term
    near the entity)`` bits, the difference being their pointwise mutual
    information. Few observations prove little, so ``log2(1 / doubt) / contexts``
    bits are added for the different contexts in which the two were seen: for a
    term that never occurs elsewhere, the sum is the exact confidence bound at
    the risk ``doubt``. Copies of one text are one context.

    Terms that leave at most ``remove_bits`` are to be removed and those that
    leave at most ``generalise_bits`` generalised, wherever they occur. Near
    means within ``reach`` words.

    Returns each row's ``doc_id, text_hash`` and ``spans``: an array of
    ``kind, start, end, action``, in code points, end exclusive, with the kinds
    of :data:`KINDS` first, then terms. Null texts have none.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    most = max(remove_bits, generalise_bits)
    near = (
        texts.select("text")
        .mapInArrow(lambda batches: map(lambda batch: _mentions(batch, reach), batches), "entity long, term string, context long, document long")
        .groupBy("entity", "term", "context", "document")
        .agg(F.lit(1))
        .groupBy("entity", "term", "context")
        .agg(F.count("*").alias("documents"))
        .groupBy("entity", "term")
        .agg(F.sum("documents").alias("together"), F.count("*").alias("contexts"))
        .withColumn("unproven", -F.log2(F.lit(doubt)) / F.col("contexts"))
        .where(F.col("unproven") <= most)
        # the entity that the term says most about; how often the term is used is the same for all
        .groupBy("term")
        .agg(F.min(F.col("unproven") - F.log2("together")).alias("least"))
    )
    candidates = settled(near)
    # rows of the same text count once; texts that occur once have the hash 0 and come counted
    counted = _occurrences(texts, candidates, counted=True).groupBy("text_hash", "term").agg(F.sum("start").alias("rows"))
    uses = counted.groupBy("term").agg(F.sum(F.when(F.col("text_hash") == 0, F.col("rows")).otherwise(1)).alias("uses"))
    bits = F.log2("uses") + F.col("least")
    telling = settled(
        candidates.join(uses, "term")
        .where(bits <= most)
        .select("term", F.when(bits <= remove_bits, "remove").otherwise("generalise").alias("action"))
    )
    terms = (
        _occurrences(texts, telling, counted=False)
        .join(telling, "term")
        .distinct()
        .groupBy(F.col("text_hash").alias("hash"))
        .agg(F.sort_array(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end", "action"))).alias("terms"))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch["text"].to_pylist()
            spans = [[{"kind": kind, "start": start, "end": end, "action": "remove"} for kind, start, end in personal_data(text)] for text in bodies]
            columns = [batch["doc_id"], pa.array(map(_text_hash, bodies), pa.int64()), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"doc_id {kind}, text_hash long, spans array<struct<kind: string, start: long, end: long, action: string>>")
    return found.join(terms, F.col("text_hash") == F.col("hash"), "left").select(
        "doc_id", "text_hash", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms")).alias("spans")
    )


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("action", pa.string())]))


def sanitise(documents: DataFrame, disclosures: DataFrame) -> DataFrame:
    """``documents`` with each text's disclosures replaced; all columns stay.

    Removed spans become their kind in brackets, such as ``[EMAIL]``;
    generalised terms keep only their kind of word: ``[Name]`` with a capital,
    ``[word]`` without. Where spans overlap, the first one's label stands for all.
    """
    spans = disclosures.groupBy(F.col("text_hash").alias("_hash")).agg(F.first("spans").alias("_spans"))

    @F.pandas_udf("long")
    def text_hash(texts):
        return texts.map(_text_hash)

    @F.pandas_udf("string")
    def replaced(texts, spans_):
        return type(texts)([_replaced(text, found) for text, found in zip(texts, spans_)], dtype=object)

    marked = boxed(documents).withColumn("_hash", text_hash(F.coalesce("text", F.lit("")))).join(spans, "_hash", "left")
    clean = F.when(F.size("_spans") > 0, replaced("text", "_spans")).otherwise(F.col("text"))
    return marked.withColumn("text", clean).select(*unboxed(documents.columns))


def _replaced(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    out, at = [], 0
    for start, end, kind, action in sorted((s["start"], s["end"], s["kind"], s["action"]) for s in spans):
        if start >= at:
            general = "[Name]" if text[start].isupper() else "[word]"
            out += [text[at:start], general if action == "generalise" else f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _text_hash(text: str) -> int:
    return _signed(xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), 7))


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _mentions(batch: pa.RecordBatch, reach: int) -> pa.RecordBatch:
    """The terms near each mention of an entity, with hashes of the entity, the context and the text."""
    rows = []
    for text in batch["text"].to_pylist():
        found = personal_data(text)
        document = _text_hash(text) if found else 0
        for kind, start, end in found:
            # far enough for the words wanted, however long the text is
            before = _TOKEN.findall(text[max(0, start - 40 * reach) : start])[-reach:]
            after = _TOKEN.findall(text[end : end + 40 * reach])[:reach]
            terms = {word.lower() for word in before + after if _WORD.fullmatch(word)}
            context = _text_hash(" ".join([*before, "", *after]))
            named = [_text_hash(f"{kind}:{entity}") for entity in entities(kind, text[start:end])]
            rows += [(entity, term, context, document) for entity in named for term in terms]
    columns = zip(*rows) if rows else ((),) * 4
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["entity", "term", "context", "document"])


def _filter(keys: DataFrame) -> np.ndarray:
    """A filter of :data:`FILTER_BITS` bits, packed, that all hashes in ``key`` pass."""
    bit = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS + 32768, bool)
    for row in rows:
        part = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        first = (row["at"] - 1) * 32768 + 1
        bits[first : first + len(part)] = part
    return np.packbits(bits, bitorder="little")


def _occurrences(texts: DataFrame, terms: DataFrame, counted: bool) -> DataFrame:
    """Where ``terms`` occur: each place, or with ``counted`` the number of texts (as ``start``) by batch.

    Tasks get a filter of :data:`FILTER_BITS` bits; the few other words that
    pass it find no partner in a later join with the terms. A second filter
    tells which texts may occur in several rows: those are counted under their
    own hash, all others under the hash 0.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(_filter(terms.select(F.xxhash64("term").alias("key"))))
    copied = texts.groupBy(F.xxhash64("text").alias("key")).count().where("count > 1")
    repeated = context.broadcast(_filter(copied) if counted else None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.unpackbits(shared.value, bitorder="little").astype(bool)
        copies = np.unpackbits(repeated.value, bitorder="little").astype(bool) if counted else None
        some, known = bool(own.any()), {}

        def passes(text: str, bits: np.ndarray) -> bool:
            return bool(bits[_signed(xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), 42)) % FILTER_BITS])

        for batch in batches:
            known.clear()
            rows, uses = [], {}
            for text in batch["text"].to_pylist() if some else ():
                words = set(text.split())
                for word in words.difference(known):
                    known[word] = frozenset(term for term in map(str.lower, _TOKEN.findall(word)) if _WORD.fullmatch(term) and passes(term, own))
                hits = frozenset().union(*filter(None, map(known.__getitem__, words)))
                if counted and hits and passes(text, copies):
                    own_hash = _text_hash(text)
                    rows += [(own_hash, term, 1, 0) for term in hits]
                elif counted:
                    for term in hits:
                        uses[term] = uses.get(term, 0) + 1
                elif hits:
                    own_hash = _text_hash(text)
                    rows += [(own_hash, m[0].lower(), *m.span()) for m in _TOKEN.finditer(text) if m[0].lower() in hits]
            rows += [(0, term, count, 0) for term, count in uses.items()]
            columns = zip(*rows) if rows else ((),) * 4
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["text_hash", "term", "start", "end"])

    return texts.select("text").mapInArrow(scan, "text_hash long, term string, start long, end long")
