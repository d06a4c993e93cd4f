"""Information-theoretic sanitisation of personal data.

Mail addresses, IP addresses, card and phone numbers are the protected entities. The corpus then tells
which other terms give an entity away: terms that share several different documents with the same entity
are counted over all documents, and a term's disclosure is the part of the entity's information
(-log2 of its frequency) that seeing the term reveals. Terms at or over the threshold are spans too, in
every document, and sanitising replaces all spans by their kind.

Positions count code points. Null texts have no spans and stay null. Rows with a repeated doc_id are
searched one by one and count each time in frequencies. Copies and near copies of a text are one piece
of evidence. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.components import connected_components
from storeshelf.llm.text import stored

# Possessive quantifiers and the look at the byte before keep long runs linear and match the same text
# as the plain patterns: what follows a run is never part of it. \G allows a start right after a match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
FOUND = "array<struct<start:int,kind_no:int,end:int,kind:string,found:string>>"
TERM = r"\p{L}{3,}"
BANDS = 8  # pairs of minima by which near copies are found: nearly all at 3/4 common word triples, few under 1/10


def using(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with the value computed once however often `then` names it."""
    return F.transform(F.array(value), then)[0]


def walk(items: Column, out_type: str, step: Callable[..., Column], after: Callable[..., Column],
         near: Callable[..., Column] | None = None) -> Column:
    """Go through items in order with a position `at`, and return the list `out` that the steps made.

    Adding to a list copies it, so that one long list would take the square of its length. The items are
    therefore taken 64 at a time: `after(at, chunk)` gives the position behind a chunk, and with these each
    chunk makes a list of its own. `near(at, chunk)` may give what the steps of a chunk need to see.
    """
    none = F.array().cast(out_type)

    def chunk(part: Column, at: Column) -> Column:
        begin = F.struct(at.alias("at"), none.alias("out"))
        return using(near(at, part) if near else F.lit(None), lambda seen: F.aggregate(
            part, begin, lambda acc, item: step(acc, item, seen, at), lambda acc: acc["out"]))

    def every(chunks: Column) -> Column:
        starts = F.aggregate(chunks, F.array(F.lit(0)), lambda at, part: F.concat(at, F.array(
            after(F.element_at(at, -1), part))))
        return using(starts, lambda at: F.flatten(F.transform(chunks, lambda part, i: chunk(part, F.get(at, i)))))

    return using(using(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / 64).cast("int")),
        lambda i: F.slice(all_items, i * 64 + 1, 64))), every)


def matches(text: Column, pattern: Column, kind: str, kind_no: int, valid=None) -> Column:
    """Spans of a pattern's matches, leftmost first and without overlap; those not valid are dropped."""
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), found.alias("hit"))
    steps = F.filter(steps, lambda s: s["hit"].isNotNull())

    def step(acc: Column, s: Column, *_) -> Column:
        begin = acc["at"] + s["gap"]
        end = begin + F.length(s["hit"])
        span = F.array(F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                                F.lit(kind).alias("kind"), s["hit"].alias("found")))
        spans = F.concat(acc["out"], span)
        return F.struct(end.alias("at"), (spans if valid is None else
                                          F.when(valid(s["hit"]), spans).otherwise(acc["out"])).alias("out"))

    return walk(steps, FOUND, step, lambda at, part: F.aggregate(
        part, at, lambda end, s: end + s["gap"] + F.length(s["hit"])))


def places(spans: Column) -> Column:
    """The spans without the text that they cover."""
    return F.transform(spans, lambda s: s.dropFields("found"))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Whether 14 to 19 digits pass the check: every second one from the right is doubled."""
    digits = F.reverse(_digits(hit))
    numbers = F.transform(F.split(F.substring(digits, 1, 19), ""), lambda d, i: F.when(
        i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.try_to_number(d, F.lit("9")).cast("int") + 1)))
    total = F.aggregate(numbers, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def entity_spans(text: Column) -> Column:
    """Spans of the protected entities with the text found, by start and then by kind."""
    none = F.array().cast(FOUND)
    number = text.rlike("[0-9]")
    kinds = [
        F.when(F.contains(text, F.lit("@")), matches(text, F.lit(EMAIL), "email", 0)),
        F.when(number, matches(text, F.lit(IP), "ip", 1, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        F.when(number, matches(text, F.lit(CARD), "card", 2, _luhn)),
        F.when(F.contains(text, F.lit("+")),
               matches(text, F.lit(PHONE), "phone", 3, lambda m: F.length(_digits(m)).between(10, 15))),
    ]
    return F.array_sort(F.concat(*[F.coalesce(k, none) for k in kinds]))


def different_texts(texts: DataFrame) -> DataFrame:
    """copy and text_group: one group for all near copies of a text. texts: copy, triples (hashes of word triples)."""
    minima = F.transform(F.sequence(F.lit(1), F.lit(2 * BANDS)), lambda k: F.array_min(
        F.transform("triples", lambda t: F.xxhash64(t, k))))
    bands = stored(texts.select("copy", minima.alias("m")).select("copy", F.explode(F.array(
        *[F.xxhash64(F.lit(b), F.col("m")[2 * b], F.col("m")[2 * b + 1]) for b in range(BANDS)])).alias("band")), "bands")
    first = stored(bands.groupBy("band").agg(F.min("copy").alias("b"), F.count("*").alias("n")).where("n > 1"),
                   "shared_bands")
    groups = connected_components(bands.join(first, "band").select(F.col("copy").alias("a"), "b"))
    return texts.select("copy").join(groups.withColumnRenamed("node", "copy"), "copy", "left").select(
        "copy", F.coalesce("component", "copy").alias("text_group"))


def disclosing_terms(docs: DataFrame, spans: DataFrame, min_contexts: int = 3, threshold: float = 0.8) -> DataFrame:
    """doc_id and terms: the terms of each document that give away an entity.

    spans: doc_id, text, spans of the documents that hold entities. Evidence is the number of different
    documents that hold both, wherever they stand; copies and near copies are one document.
    """
    spans = spans.withColumn("copy", F.xxhash64("text"))
    entity = F.explode(F.array_distinct("spans.found"))
    holders = stored(spans.select("copy", entity.alias("entity")).groupBy("entity", "copy")
                     .agg(F.count("*").alias("rows")), "holders")
    # An entity in fewer texts than that can't have the evidence, so its documents need no further look.
    repeated = stored(holders.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("rows").alias("with_entity"))
                      .where(F.col("texts") >= min_contexts).drop("texts"), "repeated_entities")
    holders = stored(holders.join(repeated, "entity"), "holders")
    rest = F.lower(F.regexp_replace(sanitised(F.col("text"), F.col("spans")), r"\[(?:EMAIL|IP|CARD|PHONE)\]", " "))
    wanted = stored(holders.select("copy").distinct(), "wanted_texts")
    texts = (spans.join(wanted, "copy", "left_semi").groupBy("copy").agg(F.min(rest).alias("rest"))
             .select("copy", F.array_distinct(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0))).alias("terms"),
                     F.split(F.trim("rest"), r"\s+").alias("words")))
    texts = stored(texts, "texts")
    triples = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(3)]))
    groups = stored(different_texts(stored(texts.select("copy", triples.alias("triples")), "triples")), "text_groups")
    pairs = stored(holders.join(groups, "copy").join(texts.select("copy", F.explode("terms").alias("term")), "copy")
                   .groupBy("entity", "term").agg(F.countDistinct("text_group").alias("contexts"),
                                                  F.sum("rows").alias("together"),
                                                  F.first("with_entity").alias("with_entity"))
                   .where(F.col("contexts") >= min_contexts), "pairs")
    # Most words beside entities are common ones. Counts of the whole vocabulary rule them out before
    # any term is looked up document by document.
    every_word = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    vocabulary = every_word.groupBy("term").agg(F.count("*").alias("with_term"))
    everything = docs.select(F.count("*").alias("n"))
    counted = pairs.join(vocabulary, "term").crossJoin(F.broadcast(everything))  # one row
    information = F.log2(F.col("n") / F.col("with_entity"))
    left = F.log2(F.col("with_term") / F.col("together"))
    telling = stored(counted.where(information - left >= threshold * information).where(information > 0)
                     .select("term").distinct(), "telling_terms")
    return stored(every_word.join(telling, "term").groupBy("doc_id")
                  .agg(F.array_sort(F.collect_set("term")).alias("terms")), "document_terms")


def find_personal_data(docs: DataFrame, min_contexts: int = 3, threshold: float = 0.8) -> DataFrame:
    """The input rows with a column `pii_spans`: entities and disclosing terms, by start.

    A column of that name is replaced; all others, whatever their names, stay as they are.
    """
    docs = docs.drop("pii_spans")
    holders = (docs.select("doc_id", "text", entity_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0))
    terms = disclosing_terms(docs, holders, min_contexts, threshold).select(F.col("doc_id").alias("term_doc"), "terms")
    row = docs.select(F.struct("*").alias("doc"), places(entity_spans(F.col("text"))).alias("pii_spans"))
    joined = row.join(terms, F.col("doc.doc_id") == F.col("term_doc"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    spans = F.when(F.col("terms").isNull(), F.col("pii_spans")).otherwise(
        F.array_sort(F.concat("pii_spans", places(matches(F.coalesce("doc.text", F.lit("")), pattern, "term", 4)))))
    return joined.select("doc.*", spans.alias("pii_spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    def after(at: Column, part: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(part, lambda s: s["end"])))

    def near(at: Column, part: Column) -> Column:
        # A substring is counted from the start of its text, so each chunk looks at its own stretch only.
        return text.substr(at + 1, F.greatest(F.array_max(F.transform(part, lambda s: s["start"])) - at, F.lit(0)))

    def step(acc: Column, s: Column, stretch: Column, begin: Column) -> Column:
        piece = F.concat(stretch.substr(acc["at"] - begin + 1, s["start"] - acc["at"]),
                         F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.array(piece)))
                        .otherwise(acc["out"]).alias("out"))

    rest = text.substr(F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(walk(spans, "array<string>", step, after, near), ""), rest)
                  ).otherwise(text)
