"""Personal data in texts, and the words that give it away."""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import text_slices
from tillroll.llm.joining import broadcast_if_short

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
# Scripts written without spaces between words (Thai to Burmese, Khmer, Japanese and Chinese), where a run of letters is no word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
LEAST_TOGETHER = 0.5   # of the texts with a telling word, how many hold the entity at least


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all e-mail and IP addresses, card and phone numbers, by start and then kind.

    Matches are the leftmost ones that do not overlap within a kind. Address parts go up
    to 255, cards have 12 to 19 digits with a right check digit, phones 9 to 15 digits;
    a match that fails is dropped and not tried again from a later start.
    """
    spans, end = [], 0
    while (at := text.find("@", end)) >= 0:
        start = end + len(text[end:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            spans.append(("email", start, end))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                                                 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _entities(text: str) -> list[str]:
    """The different protected entities of the text."""
    found = {}
    for kind, start, end in personal_spans(text):
        value = text[start:end].lower() if kind == "email" else text[start:end] if kind == "ip" else _digits(text[start:end])
        found[f"{kind}:{value}"] = True
    return list(found)


def _words(text: str, entities: list[str]) -> dict[str, tuple[bool, int]]:
    """The different words of the text in lower case: whether each is part of an address's name, and a hash of the words beside it."""
    named = {part for e in entities if e.startswith("email:") for part in WORD.findall(e[6:e.index("@")])}
    spelled = [w.lower() for w in WORD.findall(text)]
    found: dict[str, tuple[bool, int]] = {}
    for before, word, after in zip(["", *spelled], spelled, [*spelled[1:], ""]):
        if word not in found and not UNSPACED.search(word):
            found[word] = word in named, zlib.crc32(f"{before} {after}".encode())
    return found


def disclosing_terms(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``text_hash, terms``: the words of each text that give away a protected entity.

    A word anywhere in a document with an entity (an address or number that
    ``personal_spans`` finds) reveals it by their pointwise mutual information over all
    documents. At most this is the entity's own information content, when the word occurs
    with that entity only. Words that reach ``share`` of it are disclosing, in whichever
    document they stand. As that alone asks less of a word the more documents there are, at
    least ``LEAST_TOGETHER`` of the word's texts must hold the entity too, however large the
    collection is. Words are compared in lower case. Runs of letters in scripts without
    spaces between words are never taken for one.

    About half of all words of a large collection occur in one text only, and chance puts
    some beside every entity, so one sighting is no evidence. Neither are copies: equal texts
    count once, and in two texts at least the word must stand between different words. A
    word that is itself part of the address (``ada`` in ``ada.l@mail.example``) needs no second text.
    """
    columns = docs.select(F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [(h, found, _words(t, found)) for t, h in zip(part["text"].to_pylist(), part["text_hash"].to_pylist()) if (found := _entities(t))]
            text_hash, entities, words = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"text_hash": pa.array(text_hash, pa.int64()), "entities": pa.array(entities, pa.list_(pa.string())),
                                   "words": pa.array([list(w) for w in words], pa.list_(pa.string())),
                                   "named": pa.array([[x for x, _ in w.values()] for w in words], pa.list_(pa.bool_())),
                                   "beside": pa.array([[x for _, x in w.values()] for w in words], pa.list_(pa.int64()))})

    holding = (columns.mapInArrow(gather, "text_hash long, entities array<string>, words array<string>, named array<boolean>, beside array<long>")
               .dropDuplicates(["text_hash"]).checkpoint())
    texts = columns.groupBy("text_hash").agg(F.count("*").alias("copies")).checkpoint()
    n = texts.count()
    # Counted per word before the join, so that its rows are words and not their places in the corpus.
    between = r"[^\p{L}\p{Nl}\p{No}]+"
    # A capital I with a dot becomes two characters in lower case, of which the second is no letter, so such texts are split first.
    split = F.when(F.contains("text", F.lit("\u0130")), F.transform(F.split("text", between), F.lower)).otherwise(F.split(F.lower("text"), between))
    words = F.explode(F.array_distinct(split)).alias("term")
    copied = broadcast_if_short(texts.where("copies > 1"))
    spread = (columns.join(copied, "text_hash", "left").select(words, (1 / F.coalesce("copies", F.lit(1))).alias("part"))
              .groupBy("term").agg(F.round(F.sum("part")).alias("term_texts")))

    placed = holding.select("text_hash", F.explode(F.arrays_zip("words", "named", "beside")).alias("word")).select(
        "text_hash", F.col("word.words").alias("term"), F.col("word.named").alias("named"), F.col("word.beside").alias("beside"))
    # A word shares no more texts with one entity than with all of them, which rules out most words early.
    some = placed.groupBy("term").agg(F.count("*").alias("held"), F.max("named").alias("ever_named")).where("held > 1 OR ever_named")
    likely = some.join(spread, "term").where(F.col("held") >= LEAST_TOGETHER * F.col("term_texts")).select("term", "held", "term_texts")
    found = holding.select("text_hash", F.explode("entities").alias("entity"))
    # Entities in the same texts are told by the same words, so one of them is enough.
    entities = found.groupBy("entity").agg(F.count("*").alias("entity_texts"), F.bit_xor("text_hash").alias("place"))
    groups = found.join(broadcast_if_short(entities), "entity").select("text_hash", "entity_texts", "place").distinct()
    together = (placed.join(broadcast_if_short(likely), "term").join(groups, "text_hash")
                .where(F.col("entity_texts") >= LEAST_TOGETHER * F.col("term_texts"))
                .groupBy("term", "held", "term_texts", "entity_texts", "place").agg(F.count("*").alias("together"), F.max("named").alias("named"),
                     (F.min("beside") != F.max("beside")).alias("apart")))
    reveals = F.log(F.col("together") * n / (F.col("term_texts") * F.col("entity_texts")))
    telling = (together.where("apart OR named").where(F.col("together") >= LEAST_TOGETHER * F.col("term_texts"))
               .where((reveals > 0) & (reveals >= share * F.log(n / F.col("entity_texts"))))
               .select("term", (F.col("held") < F.col("term_texts")).alias("elsewhere")).distinct().checkpoint())
    # Most of these words stand in no other texts than those with entities; only for the rest are all texts read again.
    inside = placed.join(broadcast_if_short(telling.where("NOT elsewhere")), "term").select("text_hash", "term")
    anywhere = columns.select("text_hash", words).join(broadcast_if_short(telling.where("elsewhere")), "term").select("text_hash", "term")
    return inside.union(anywhere).groupBy("text_hash").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, share: float = 0.8, carried: list[str] | None = None) -> DataFrame:
    """The ``carried`` columns of ``docs`` (default: all) with ``spans``: kind, start and end (code points, end exclusive) of all personal data in ``text``.

    Replaces a column ``spans``. Besides the kinds of ``personal_spans`` there are ``term``
    spans, for the words that ``disclosing_terms`` finds, where they stand outside the other
    spans; all are ordered by start and then kind. NULL and empty texts have no spans. Every row gives one row; an empty table
    gives none.

    Texts are only read where they are, unless very many documents hold disclosing words:
    the list of these documents joins the texts, and is broadcast when it is short.
    """
    names = [c for c in carried or docs.columns if c != "spans"]
    telling = disclosing_terms(docs, share).select(F.col("text_hash").alias("telling_hash"), F.array_sort("terms").alias("telling_terms"))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    telling = broadcast_if_short(telling, "sum(size(telling_terms))")
    joined = rows.join(telling, F.xxhash64("text") == F.col("telling_hash"), "left")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in text_slices(batches):
            out = []
            for text, terms in zip(part["text"].to_pylist(), part["telling_terms"].to_pylist()):
                spans = personal_spans(text) if text else []
                if terms:
                    wanted = set(terms)
                    edges = [0, *itertools.accumulate((end for _, _, end in spans), max)]
                    gaps = zip(edges, [*(start for _, start, _ in spans), len(text)])
                    spans += [("term", *m.span()) for a, b in gaps for m in WORD.finditer(text, a, b) if m[0].lower() in wanted]
                    spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(out, kind)], ["row", "spans"])

    row_type = joined.schema["row"].dataType.simpleString()
    found = joined.select("row", "text", "telling_terms").mapInArrow(find, f"row {row_type}, spans {SPAN_TYPE}")
    return found.select(*[F.col(f"row.`{c}`").alias(c) for c in names], "spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first one counts."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        later = F.struct((span["end"] + 1).alias("at"), F.concat(
            done["out"], F.substring(text, done["at"], span["start"] + 1 - done["at"]), F.lit("["), span["kind"], F.lit("]")).alias("out"))
        return F.when(span["start"] + 1 >= done["at"], later).otherwise(done)

    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"], F.length(text))))


def span_line(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``, from ``find_personal_data``.

    ``base_sha256`` covers all spans but the disclosing terms, in the form of ``span_line``.
    """
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    base = F.sha2(span_line(F.filter("spans", lambda s: s["kind"] != "term")), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), span_line(F.col("spans")).alias("spans"))
