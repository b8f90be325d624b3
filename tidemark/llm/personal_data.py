"""Personal data in texts, and the words around it that give it away.

Addresses and numbers are found by their form.  A word next to them may reveal
them even after they are gone, as a name does that hardly occurs without its
e-mail address.  How much a word tells of an entity is estimated from the whole
corpus: pointwise mutual information, as a share of the information that naming
the entity carries.  Words that disclose more than a threshold are generalised,
and those that disclose nearly all are removed.  Everything runs as SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text
from tidemark.session import scratch_dir


class Kind(NamedTuple):
    """A kind of personal data: its name, a text that every match holds (if any), and its pattern."""

    name: str
    sign: str
    pattern: str


# The patterns only start at the beginning of a run of characters and never give characters back, so that time grows with
# the length of a text, whatever it holds.
KINDS = (
    # local part, @, domain with a dot
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    # four numbers with dots between
    Kind("ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    # 16 to 19 digits, each after a blank or hyphen or none, with no further digit before or after
    Kind("card", "", r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"),
    # a plus, then digits with blanks, brackets, dots and hyphens
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
# type of a list of matches, and how many of them are gathered in one go
SPANS, BLOCK = "array<struct<start: int, end: int, value: string>>", 256
WORD = r"[\p{L}\p{N}]+"
# code points on either side of an entity in which words may give it away
REACH = 64
# different texts in which a word must stand near an entity before the two are linked
LEAST_TEXTS = 2
# share of an entity's information from which a word is generalised, and from which it is removed
GENERALISED, REMOVED = 0.8, 0.95


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used inside further lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: start, end (code points from 0, end exclusive) and value."""
    # the text between matches tells where they stand; after the last match comes one more part
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, value: F.struct(F.char_length(before).alias("before"), value.alias("value")))

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + part["before"]
        end = start + F.char_length(part["value"])
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(found)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["end"].alias("end"), F.expr(f"cast(array() as {SPANS})").alias("spans"))
        return once(F.aggregate(block, start, add), lambda found: F.struct(
            found["end"].alias("end"), F.concat(done["blocks"], F.array(found["spans"])).alias("blocks")))

    # an array is copied whenever it grows, so many matches are gathered in blocks
    blocks = once(F.filter(parts, lambda part: part["value"].isNotNull()), lambda own: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int")), lambda i: F.slice(own, i * BLOCK + 1, F.lit(BLOCK))))
    return F.aggregate(blocks, F.expr(f"struct(0 as end, cast(array() as array<{SPANS}>) as blocks)"), add_block,
                       lambda done: F.flatten(done["blocks"]))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice, without nines."""
    counted = lambda digit, i: F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    values = F.transform(F.transform(F.split(F.reverse(digits), ""), lambda x: F.coalesce(F.try_to_number(x, F.lit("9")).cast("int"), F.lit(0))), counted)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What the pattern of a kind can't tell."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        numbers = F.transform(F.split(value, "[.]"), lambda x: F.ltrim(x, F.lit("0")))
        return F.forall(numbers, lambda x: (F.char_length(x) < 3) | ((F.char_length(x) == 3) & (x <= "255")))
    if kind == "card":
        return passes_luhn(digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def of_kind(text: Column, kind: Kind) -> Column:
    """Personal data of one kind: kind, start, end, value."""
    valid = F.filter(matches(text, kind.pattern), lambda m: is_valid(kind.name, m["value"]))
    found = F.transform(valid, lambda m: F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                                  m["value"].alias("value")))
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, value: string>>)")
    return F.when(text.contains(kind.sign) if kind.sign else text.rlike(kind.pattern), found).otherwise(none)


def entities(text: Column) -> Column:
    """Personal data of all kinds, by kind and start."""
    return F.concat(*[of_kind(text, kind) for kind in KINDS])


def words_near(text: Column, found: Column) -> Column:
    """Words within REACH of each entity: entity, term (lower case), start, end."""

    def around(entity: Column) -> Column:
        start = F.greatest(F.lit(0), entity["start"] - REACH)
        length = entity["end"] + REACH - start
        window = F.struct(start.alias("start"), F.substr(text, start + 1, length).alias("text"))
        return once(window, lambda w: once(F.struct(w["start"].alias("start"), F.char_length(w["text"]).alias("length"), matches(
            w["text"], WORD).alias("words")), lambda w: of_window(entity, w, length)))

    def of_window(entity: Column, window: Column, length: Column) -> Column:
        start = window["start"]
        # a word at the edge of the window may go on beyond it, unless the text ends there
        whole = lambda w: ((w["start"] > 0) | (start == 0)) & ((w["end"] < window["length"]) | (window["length"] < length))
        outside = lambda w: (start + w["end"] <= entity["start"]) | (start + w["start"] >= entity["end"])
        return F.transform(F.filter(window["words"], lambda w: whole(w) & outside(w)), lambda w: F.struct(
            F.lower(entity["value"]).alias("entity"), F.lower(w["value"]).alias("term"),
            (start + w["start"]).alias("start"), (start + w["end"]).alias("end")))

    return F.flatten(F.transform(found, around))


def disclosing_words(near: DataFrame, documents: DataFrame, every: int) -> DataFrame:
    """Words that give entities away: term, entity and disclosure (up to 1).

    ``near`` has one row per different text, word and entity near it: text_id,
    copies (documents with that text), term, entity.  Every count is one of
    documents, over all ``every`` of them.
    """
    once = near.groupBy("text_id", "term", "entity").agg(F.max("copies").alias("copies"))
    together = (once.groupBy("term", "entity").agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts"))
                .filter(F.col("texts") >= LEAST_TEXTS))
    holding = (near.groupBy("text_id", "entity").agg(F.max("copies").alias("copies"))
               .groupBy("entity").agg(F.sum("copies").alias("with_entity")))
    words = F.array_distinct(F.regexp_extract_all(F.lower(whole_text()), F.lit(WORD), F.lit(0)))
    known = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    # log P(entity | word) / P(entity), as a share of log 1 / P(entity)
    told = F.log(F.col("together") * float(every) / F.col("with_term") / F.col("with_entity"))
    share = F.try_divide(told, F.log(float(every) / F.col("with_entity")))
    return (together.join(holding, "entity").join(known, "term")
            .select("term", "entity", share.alias("disclosure")).filter(F.col("disclosure") >= GENERALISED))


def find_personal_data(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns to keep, and ``spans``: kind, start, end of all personal data in each document.

    Kinds are email, ip, card and phone; ``general`` marks words to generalise
    and ``remove`` words to remove, because they disclose an entity that stands
    near them.  Spans are in the order of kind and start, count code points
    from 0, and end before ``end``.  Null and empty texts have none.  Each row
    is looked at for itself, whatever ids it shares.  A column to keep that is
    called spans is replaced.
    """
    spark = documents.sparkSession
    keep = [x for x in keep if x != "spans"]
    row = F.struct(*keep).alias("_row")
    found = documents.select(row, whole_text().alias("_text")).withColumn("_found", entities(F.col("_text")))
    near = F.when(F.size("_found") > 0, words_near(F.col("_text"), F.col("_found")))
    path = scratch_dir(spark, "personal-data")
    found.select("_row", F.when(F.size("_found") > 0, F.sha2("_text", 256)).alias("_text_id"),
                 F.transform("_found", lambda x: x.dropFields("value")).alias("_base"), near.alias("_near")).write.parquet(path)
    marked = spark.read.parquet(path)
    holders = marked.filter(F.col("_text_id").isNotNull())
    pairs = (holders.groupBy(F.col("_text_id").alias("text_id")).agg(F.count(F.lit(1)).alias("copies"), F.any_value("_near").alias("_near"))
             .select("text_id", "copies", F.inline("_near")))
    level = F.when(F.col("disclosure") >= REMOVED, "remove").otherwise("general")
    added = (pairs.join(disclosing_words(pairs, documents, marked.count()), ["term", "entity"])
             .groupBy("text_id", "start", "end").agg(F.max(level).alias("kind"))
             .groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("_added")))
    apart = lambda word: ~F.exists("_base", lambda b: (b["start"] < word["end"]) & (b["end"] > word["start"]))
    spans = F.concat("_base", F.filter(F.coalesce("_added", F.array()), apart))
    complete = holders.join(added, F.col("_text_id") == F.col("text_id"), "left").select("_row.*", spans.alias("spans"))
    return complete.unionByName(marked.filter(F.col("_text_id").isNull()).select("_row.*", F.col("_base").alias("spans")))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by their kind in brackets, or left out where the kind is ``remove``.

    Of spans that overlap, the first one names what replaces them all.
    """
    ordered = F.array_sort(spans, lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))

    def add(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "remove", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.concat(done["text"], F.substr(text, done["end"] + 1, span["start"] - done["end"]), mark)
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                        F.when(span["start"] >= done["end"], kept).otherwise(done["text"]).alias("text"))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), add,
                       lambda done: F.concat(done["text"], F.substr(text, done["end"] + 1, F.char_length(text))))


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without personal data and the words that disclose it.

    Null texts become empty.
    """
    whole = documents.select(F.struct("*").alias("_document"), "text")
    text = F.col("_document.text")
    cleaned = F.when(F.size("spans") > 0, without_spans(text, F.col("spans"))).otherwise(F.coalesce(text, F.lit("")))
    return find_personal_data(whole, keep=["_document"]).select(*[
        cleaned.alias(x) if x == "text" else F.col("_document").getField(x).alias(x) for x in documents.columns])
