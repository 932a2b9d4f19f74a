"""Personal data: patterns find protected values, co-occurrence finds what reveals them.

Patterns locate e-mail addresses, IP addresses, card and phone numbers in whole
texts.  Each value found is a protected entity.  Words that stand near an entity
are then measured over the whole corpus: the pointwise mutual information of
word and entity, divided by the entity's information content, says how much of
the entity the word gives away (1: it names the entity; 0: nothing).  Words
above one threshold are generalised, above a higher one removed, wherever they
stand in any document: the word alone already points to the entity.

A word counts only if its evidence is independent: it must be seen near the
entity in several different surroundings, so copies of one text prove nothing.

Everything is built from DataFrame functions.  Defined results: a null text is
read as empty and has no spans; repeated rows give repeated results; documents
without ``doc_id`` give no evidence, but words are hidden in them as in all others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.storage import stored

# Runs are possessive and start only at a run's beginning (or where the last
# match ended), so very long runs cost linear time and no recursion.
EMAIL_CHARS = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{EMAIL_CHARS})|\G){EMAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPAN = "array<struct<kind:string,start:long,end:long,value:string>>"
WORD = r"[\p{L}\p{N}]+"
TERM = "term"
SECTION = 4096
BROADCAST_TERMS = 500_000  # about 30 MB of short words


@dataclass(frozen=True)
class Disclosure:
    """When a word near a protected entity counts as revealing it."""

    window: int = 80  # characters looked at on either side of an entity
    min_surroundings: int = 3  # different neighbour pairs a word must be seen with
    generalise_at: float = 0.85  # share of the entity's information
    remove_at: float = 0.95


def _row_key() -> Column:
    """Tells rows apart by id and text; rows that share both have the same words to hide."""
    return F.xxhash64("doc_id", "text")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 16 to 19 digits carry a valid check digit."""
    padded = F.lpad(_digits(value), 20, "0")  # even length: the first of each pair is doubled
    doubled = F.translate(padded, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.lit(19), F.lit(2))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.substring(doubled, i, F.lit(1)).cast("int")
                        + F.substring(padded, i + 1, F.lit(1)).cast("int"))
    return total % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of longs, what ``step`` made of 0 and all elements before it.

    A growing array is copied for every element, so the array is worked on in
    blocks of about the root of its size: very many elements stay affordable.
    """
    def scan(some: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<long>").alias("out"))
        add = lambda acc, x: F.struct(step(acc["at"], x).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out"))
        return F.aggregate(some, start, add, lambda acc: acc["out"])

    def in_blocks(v: Column) -> Column:
        size = F.greatest(F.size(v), F.lit(1))
        width = F.ceil(F.sqrt(size)).cast("int")
        return F.transform(F.sequence(F.lit(1), size, width), lambda i: F.slice(v, i, width))

    zero = F.lit(0).cast("long")
    return _once(_once(values, in_blocks), lambda blocks: F.flatten(
        F.zip_with(blocks, scan(F.transform(blocks, lambda b: F.aggregate(b, zero, step)), zero), scan)))


def _placed(text: Column, pattern: Column, kind: Column) -> Column:
    """Every match of ``pattern`` with its code-point span, from matches and gaps."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))
    steps = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("m"), g.alias("g")))
    steps = F.filter(steps, lambda s: s["m"].isNotNull())

    def span(s: Column, before: Column) -> Column:
        begin = before + s["g"]
        return F.struct(kind.alias("kind"), begin.alias("start"), (begin + F.length(s["m"])).alias("end"), s["m"].alias("value"))

    return _once(steps, lambda found: F.zip_with(
        found, _running(F.transform(found, lambda s: s["g"] + F.length(s["m"])), lambda a, b: a + b), span)).cast(SPAN)


def _sections(text: Column) -> Column:
    """``text`` in sections of ``SECTION`` characters, so that taking a part doesn't count from the text's start."""
    return F.when(F.length(text) > SECTION, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SECTION}}}"), F.lit(0))).otherwise(F.array(text))


def _part(sections: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text given as ``_sections``."""
    first = F.floor(start / SECTION)
    near = F.slice(sections, (first + 1).cast("int"), (F.floor(end / SECTION) - first + 1).cast("int"))
    return F.substring(F.array_join(near, ""), (start - first * SECTION + 1).cast("int"), (end - start).cast("int"))


def pattern_spans(text: Column) -> Column:
    """Spans of all pattern kinds, ordered by kind as in ``PATTERNS``, then start."""
    found = []
    for kind, pattern in PATTERNS.items():
        seen = F.contains(text, F.lit(SIGNS[kind])) & text.rlike(pattern)
        spans = F.filter(_placed(text, F.lit(pattern), F.lit(kind)), lambda s: VALID[kind](s["value"]))
        found.append(F.when(seen, spans).otherwise(F.array().cast(SPAN)))
    return F.concat(*found)


def find_patterns(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """doc_id, key, spans, and near: per span its entity and the words on either side."""
    rows = docs.select("doc_id", _row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "key", _sections(F.col("text")).alias("sections"), pattern_spans(F.col("text")).alias("spans"))
    w = disclosure.window

    def around(s: Column) -> Column:
        first = F.greatest(s["start"] - w, F.lit(0))
        left = _part(F.col("sections"), first, s["start"])
        right = _part(F.col("sections"), s["end"], s["end"] + w)
        # A word cut by the window's edge is left out.
        left = F.when(first > 0, F.regexp_replace(left, rf"^{WORD}", "")).otherwise(left)
        right = F.when(F.length(right) == w, F.regexp_replace(right, rf"{WORD}$", "")).otherwise(right)
        sides = F.array(*[F.regexp_extract_all(F.lower(x), F.lit(WORD), F.lit(0)) for x in (left, right)])
        plain = F.when(s["kind"] == "email", F.lower(s["value"])).when(s["kind"] == "ip", s["value"]).otherwise(_digits(s["value"]))
        return F.struct(F.xxhash64(s["kind"], plain).alias("entity"), sides.alias("sides"))

    return rows.select("doc_id", "key", "spans", F.transform("spans", around).alias("near"))


def revealing_terms(docs: DataFrame, found: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """term, remove: words to hide in all documents, by corpus co-occurrence.

    ``found`` is the stored result of ``find_patterns``.  Only words with enough
    independent evidence are counted over the corpus, so the pass over all words
    is joined with a short list; it is broadcast only below a checked row count.
    A word that reveals several entities is treated by its strongest rating.
    """
    seen = found.where(F.col("doc_id").isNotNull() & (F.size("near") > 0)).select(F.explode("near").alias("n"))
    seen = seen.select("n.entity", F.explode("n.sides").alias("side"))
    neighbours = F.transform("side", lambda t, i: F.struct(t.alias("term"), F.xxhash64(
        F.get("side", i - 1), F.lit("|"), F.get("side", i + 1)).alias("place")))
    seen = seen.select("entity", F.explode(neighbours).alias("x")).select("entity", "x.*")
    together = seen.groupBy("entity", "term", "place").count().groupBy("entity", "term").agg(
        F.sum("count").alias("both"), F.count("*").alias("places"))
    likely = stored(together.where(F.col("places") >= disclosure.min_surroundings).drop("places"), "likely-terms")
    few = likely.count()
    if few == 0:
        return likely.select("term", F.lit(True).alias("remove"))
    terms = likely.select("term").distinct()
    words = docs.select(F.explode(_words()).alias("term"))
    if few <= BROADCAST_TERMS:
        uses = words.join(F.broadcast(terms), "term").groupBy("term").agg(F.count("*").alias("uses"))
    else:
        uses = words.groupBy("term").agg(F.count("*").alias("uses")).join(terms, "term")
    total = docs.count()
    entities = found.where(F.size("near") > 0).select(F.explode("near.entity").alias("entity")).groupBy("entity").agg(F.count("*").alias("times"))
    # PMI(term, entity) / IC(entity) = 1 + log p(entity | term) / IC(entity)
    content = -F.log(F.least(F.col("times") / F.lit(float(total)), F.lit(0.999)))
    given = F.log(F.least(F.col("both") / F.col("uses"), F.lit(1.0)))
    rated = likely.join(uses, "term").join(entities, "entity").select("entity", "term", (1 + given / content).alias("shown"))
    rated = rated.where(F.col("shown") >= disclosure.generalise_at)
    return rated.groupBy("term").agg((F.max("shown") >= disclosure.remove_at).alias("remove"))


def _words() -> Column:
    return F.split(F.lower("text"), r"[^\p{L}\p{N}]+")


def hidden_words(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """key and ``hidden``, a map from each word to hide in that row to whether it is removed.

    Rows without such words are left out.  ``terms`` is a result of ``revealing_terms``.
    """
    terms = stored(terms, "revealing-terms")
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    words = docs.select(_row_key().alias("key"), F.explode(F.array_distinct(_words())).alias("term"))
    pairs = F.map_from_entries(F.collect_set(F.struct("term", "remove")))
    return stored(words.join(terms, "term").groupBy("key").agg(pairs.alias("hidden")), "hidden-terms")


def term_spans(text: Column, terms: Column) -> Column:
    """Spans of whole words of ``text`` that are in the array ``terms``, in any case."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(terms) > 0, _placed(text, pattern, F.lit(TERM))).otherwise(F.array().cast(SPAN))


def personal_spans(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """Per document: doc_id, spans (by pattern) and terms (by disclosure)."""
    found = stored(find_patterns(docs, disclosure), "personal-patterns")
    hidden = hidden_words(docs, revealing_terms(docs, found, disclosure))
    placed = docs.select(_row_key().alias("key"), "text").join(hidden, "key").select(
        "key", term_spans(F.col("text"), F.map_keys("hidden")).alias("terms"))
    placed = placed.groupBy("key").agg(F.first("terms").alias("terms"))
    return found.join(placed, "key", "left").select("doc_id", "spans", F.coalesce("terms", F.array().cast(SPAN)).alias("terms"))


def sanitise(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars`` follows if present.

    Pattern spans become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.
    Revealing words become ``[NUMBER]`` or ``[WORD]`` when generalised, and
    vanish when removed.  Overlapping spans are replaced together, by what stands for the
    first one, or for the longest of those that start there.
    """
    columns = docs.columns
    found = stored(find_patterns(docs, disclosure), "personal-patterns")
    hidden = hidden_words(docs, revealing_terms(docs, found, disclosure))
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("d"), _row_key().alias("key")).join(hidden, "key", "left")
    text = F.col("d.text")
    words = F.coalesce(F.map_keys("hidden"), F.array().cast("array<string>"))
    rows = rows.select("d", "hidden", F.concat(pattern_spans(F.coalesce(text, F.lit(""))), term_spans(text, words)).alias("spans"))

    def stand_in(s: Column) -> Column:
        general = F.when(s["value"].rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")
        word = F.when(F.element_at("hidden", F.lower(s["value"])), "").otherwise(general)
        return F.when(s["kind"] == TERM, word).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))

    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["end"].alias("end"), stand_in(s).alias("by"))))
    rows = rows.select("d", ordered.alias("spans"), _sections(text).alias("sections"))
    reached = _running(F.col("spans.end"), lambda a, b: F.greatest(a, b))  # where the spans before each one end
    pieces = F.zip_with("spans", reached, lambda s, at: F.when(
        s["start"] >= at, F.concat(_part(F.col("sections"), at, s["start"]), s["by"])).otherwise(""))
    rest = _part(F.col("sections"), F.array_max("spans.end"), F.length(text))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
    rows = rows.select("d", clean.alias("clean"))
    new = {"text": F.col("clean")}
    if "n_chars" in columns:
        new["n_chars"] = F.when(F.col("clean") == text, F.col("d.n_chars")).otherwise(F.length("clean")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col(f"d.`{c}`")).alias(c) for c in columns])
