"""Personal data in texts: fixed formats first, then identifiers found by their context.

Emails, IP addresses, card and phone numbers are found by their format.  They
then serve as seeds: the words before and after them become patterns, patterns and
candidates (numbers in any grouping, and addresses spelled out) score each other over a few
rounds, and candidates that stand where personal data usually stands are added.  Everything runs as Spark SQL
expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints
from adtally.sources.tables import read_table

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_USER = "A-Za-z0-9._%+-"

#: Kinds in the order in which spans with one start are listed, with their format.  A match begins
#: where its run of characters begins or where the match before ended, which keeps long runs linear.
FORMATS = {
    "email": rf"(?:(?<![{_USER}])|\G)[{_USER}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A token with five digits or more, without the punctuation that ends it.
NUMBER_LIKE = r"(?<!\S)(?:[^\s0-9]*+[0-9]){5}(?:[^\s]*[^\s.,;:!?)])?"
_GROUP = r"(?![0-9]++(?:\.[0-9]++){3})(?:\([0-9]++\)|[0-9]++)(?:[()/.-]*+[0-9]++)*+(?![^\s.,;:!?)])"
#: Groups of digits with spaces between them, as in "0171 555 0199".
SPACED_NUMBER = rf"(?<![^\s(:]){_GROUP}(?:\x20(?:[/-]\x20)?{_GROUP})++"
_DOT = r"(?:\s*+[\[({<]\s*+dot\s*+[\])}>]\s*+|\s++dot\s++)"
_AT = r"\s*+(?:@|[\[({<]\s*+at\s*+[\])}>]|(?<=\s)at(?=\s))\s*+"
_NAME = r"\p{L}\p{N}._%+-"
_HOST = rf"[\p{{L}}\p{{N}}-]++(?:(?:\.|{_DOT})[\p{{L}}\p{{N}}-]++)++"
#: An address with its signs spelled out or set apart, as in "jo [at] example dot org".  In "me at jo.b at
#: example.org", the name is "jo.b".
SPELLED_ADDRESS = rf"(?i)(?<![{_NAME}])[{_NAME}]++(?:{_DOT}[{_NAME}]++){{0,5}}+{_AT}{_HOST}(?!{_AT}{_HOST})"
#: Candidates that only their context can tell to be personal data.
CANDIDATES = {"token": NUMBER_LIKE, "number": SPACED_NUMBER, "address": SPELLED_ADDRESS}

ROUNDS = 3
#: Distinct known identifiers that a pattern must have been seen around.
MIN_SUPPORT = 3
#: Share of known identifiers among all candidates of a pattern, and the least score of an added candidate.
MIN_CONFIDENCE = 0.7
#: Spans of one text that are handled together.
PART = 200
#: Characters read on either side for the context.
CONTEXT = 60


def _of_format(kind: str) -> Callable[[Column], Column]:
    """Whether a span's text meets the rules of its kind beyond the format."""
    return lambda span: _valid(kind, span["found"])


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order: start and end in code points, the kind, the text found and the text around."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    after = F.regexp_extract_all(text, F.lit(rf"{pattern}(?=((?s:.{{0,{CONTEXT}}})))"), F.lit(1))
    zipped = F.arrays_zip(found.alias("found"), after.alias("after"), F.split(text, pattern, -1).alias("gap"))
    empty = F.expr("CAST(array() AS array<struct<start:int,end:int,kind:string,found:string,before:string,after:string>>)")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["found"])
        before = F.right(F.concat(state["tail"], item["gap"]), F.lit(CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        item["found"].alias("found"), before.alias("before"), item["after"].alias("after"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.right(F.concat(before, F.coalesce(item["found"], F.lit(""))), F.lit(CONTEXT)).alias("tail"),
                        F.when(item["found"].isNotNull(), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def part_step(state: Column, part: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["tail"].alias("tail"), empty.alias("spans"))
        return _let(F.aggregate(part, start, step), lambda done: F.struct(
            done["at"].alias("at"), done["tail"].alias("tail"), F.concat(state["parts"], F.array(done["spans"])).alias("parts")))

    none = F.filter(F.array(empty), lambda s: F.lit(False))
    spans = F.aggregate(_parts(zipped), F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("parts")),
                        part_step, lambda s: F.flatten(s["parts"]))
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _parts(items: Column) -> Column:
    """An array in parts of ``PART`` items.

    Adding to an array copies it, so a text with very many spans is worked through part by part.
    """
    return _let(items, lambda items: F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PART).cast("int")),
                                                 lambda k: F.slice(items, k * PART + 1, PART)))


def _ranges(spans: Column) -> Column:
    """Spans in parts, each with the range of text that it covers."""
    parts = F.filter(_parts(spans), lambda part: F.size(part) > 0)
    return F.transform(parts, lambda part: F.struct(
        F.array_min(F.transform(part, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(part, lambda s: s["end"])).alias("end"), part.alias("spans")))


def _overlaps(ranges: str) -> Callable[[Column], Column]:
    """Whether a span overlaps one of those that ``_ranges`` put in the column."""
    meets = lambda a, b: (b["start"] < a["end"]) & (a["start"] < b["end"])
    return lambda a: F.exists(ranges, lambda part: meets(a, part) & F.exists(part["spans"], lambda b: meets(a, b)))


def _in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed in ``FORMATS``, as (start, rank, end, kind)."""
    ranks = F.create_map(*[F.lit(x) for k, kind in enumerate(FORMATS) for x in (kind, k)])
    return F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All personal data in every whole text.

    Returns a row per document: ``doc_id``, ``text_hash`` (of the text, to tell rows that
    share an id apart), ``base`` (spans found by format) and ``spans`` (those and the ones
    found by context).  Spans are (start, rank, end, kind) in code points, end exclusive, by
    start.  A null or empty text has none.
    """
    prepare_checkpoints(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    for kind, pattern in (FORMATS | CANDIDATES).items():
        rows = rows.withColumn(f"_{kind}", _matches(F.col("text"), kind, pattern))
    base = F.concat(*[F.filter(f"_{kind}", _of_format(kind)) for kind in FORMATS])
    apart = lambda kind: F.filter(f"_{kind}", lambda c: ~_overlaps("known_ranges")(c))
    five_digits = lambda c: F.length(F.regexp_replace(c["found"], "[^0-9]", "")) >= 5
    # A token inside a spaced number may be the identifier by itself, but counts as no candidate of its own.
    tokens = F.transform(apart("token"), lambda c: c.withField("kind", F.when(_overlaps("number_ranges")(c), "part").otherwise("number")))
    marked = (rows.withColumn("known", base).withColumn("known_ranges", _ranges(F.col("known")))
              .withColumn("_number", F.filter(apart("number"), five_digits)).withColumn("number_ranges", _ranges(F.col("_number")))
              .select("doc_id", "text_hash", "known", F.concat("_number", tokens, apart("address")).alias("other")).checkpoint())

    added = _found_by_context(marked)
    key = ["doc_id", "text_hash"]
    joined = marked.alias("m").join(
        added.alias("a"), F.col("m.doc_id").eqNullSafe(F.col("a.doc_id")) & (F.col("m.text_hash") == F.col("a.text_hash")),
        "left").select(*[F.col(f"m.{k}") for k in key], "known", "added")
    slim = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    both = F.concat(slim(F.col("known")), F.coalesce("added", F.expr("CAST(array() AS array<struct<start:int,end:int,kind:string>>)")))
    return joined.select(*key, _in_order(F.col("known")).alias("base"), _in_order(both).alias("spans"))


def _context(side: str, word: int) -> Column:
    """Two words next to a mention, from the ``word``-th on; a line break stands for each that the text lacks."""
    words = F.regexp_extract_all(F.lower(side), F.lit(r"\S+"), F.lit(0))
    missing = F.array_repeat(F.when(F.length(side) < CONTEXT, "\n").otherwise(""), 2)
    return F.array_join(F.slice(F.concat(missing, words) if word < 0 else F.concat(words, missing), word, 2), " ")


def _found_by_context(marked: DataFrame) -> DataFrame:
    """Candidates that stand in the contexts of known personal data, as spans per document.

    Addresses are judged by the contexts of emails, numbers by those of the other kinds.
    """
    mention = marked.select("doc_id", "text_hash", F.explode(F.concat("known", "other")).alias("s")).select(
        "doc_id", "text_hash", "s.*")
    # Words hold no white space, so a tab can mark the mention's own place.
    sides = F.array(F.concat(_context("before", -2), F.lit("\t")), F.concat(F.lit("\t"), _context("after", 1)))
    edges = (mention.select("found", "kind", F.explode(sides).alias("words")).where(F.col("words").rlike(r"\S"))
             .select(F.struct(F.col("kind").isin("email", "address").alias("address"), "words").alias("pattern"), "found", "kind")
             .distinct().checkpoint())
    known = edges.where(F.col("kind").isin(*FORMATS)).select("pattern", "found", "kind", F.lit(1.0).alias("score"))
    unknown = (edges.where(~F.col("kind").isin(*FORMATS)).groupBy("pattern", "found")
               .agg(F.max(F.col("kind") != "part").alias("whole")))
    all_found = edges.where("kind <> 'part'").groupBy("pattern").agg(F.count("*").alias("n"))
    scored = known
    for _ in range(ROUNDS):
        patterns = (scored.groupBy("pattern", "kind").agg(F.sum("score").alias("weight"))
                    .join(all_found, "pattern")
                    .where((F.col("weight") >= MIN_SUPPORT) & (F.col("weight") >= MIN_CONFIDENCE * F.col("n")))
                    .select("pattern", "kind", (F.col("weight") / (F.col("n") + 1)).alias("confidence")))
        instances = (unknown.join(patterns, "pattern").groupBy("found", "kind")
                     .agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score")))
        scored = known.union(unknown.where("whole").join(instances, "found").select("pattern", "found", "kind", "score"))
    taken = (instances.where(F.col("score") >= MIN_CONFIDENCE).groupBy("found")
             .agg(F.max_by("kind", F.struct("score", "kind")).alias("as_kind")))
    return (mention.where(~F.col("kind").isin(*FORMATS)).join(taken, "found").groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("start", "end", F.col("as_kind").alias("kind"))).alias("added")))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans share the mark of the first.  Texts without personal data, null
    texts and all other columns stay as they are.
    """
    found = find_personal_data(documents).where(F.size("spans") > 0).distinct().select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))

    def step(base: Column, text: Column) -> Callable[[Column, Column], Column]:
        def add(state: Column, s: Column) -> Column:
            kept = F.substring(text, state["at"] - base + 1, s["start"] - state["at"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= state["at"], F.concat(state["out"], kept, F.lit("<"), F.upper(s["kind"]), F.lit(">")))
                            .otherwise(state["out"]).alias("out"))
        return add

    def part_step(state: Column, part: Column) -> Column:
        at = state["at"]
        length = F.array_max(F.transform(part, lambda s: s["end"])) - at
        done = _let(F.substring(F.col("text"), at + 1, length), lambda text: F.aggregate(
            part, F.struct(at.alias("at"), F.lit("").alias("out")), step(at, text)))
        return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["outs"], F.array(d["out"])).alias("outs")))

    clean = F.aggregate(_parts(F.col("_spans")), F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("outs")),
                        part_step, lambda s: F.concat(F.array_join(s["outs"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = documents.join(found, documents["doc_id"].eqNullSafe(F.col("_id"))
                            & (F.xxhash64(documents["text"]) == F.col("_hash")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))).select(
        *[F.col(f"`{c}`") for c in documents.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the spans found by format, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
