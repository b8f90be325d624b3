"""Fingerprints of documents as Merkle trees.

A text is a list of sections, parted by blank lines, a section is a list of
paragraphs, one per line, and a paragraph is a list of phrases.  A node's hash
is made of the hashes below it, so equal roots mean equal texts, and where
roots differ, the branches that differ lead to the edited paragraphs.  A
fingerprint holds the whole tree with shortened hashes, so two fingerprints are
enough to find an edit and to tell how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text

# a phrase ends after a stop and a blank, or after 64 characters
PHRASE = r"(?s).{0,62}?[.,;:!?][ \t]|.{1,64}"
# hexadecimal digits that a fingerprint keeps of the hashes of sections and paragraphs, and of phrases
BRANCH_DIGITS, PHRASE_DIGITS = 16, 8
# documents that one task puts in order
RANGE_DOCUMENTS = 4096
# bounds of ranges that are looked through at once
CUT_BLOCK = 64


def sections(text: Column) -> Column:
    """The tree below the root: sections with their hash and paragraphs, and those with their hash and the hashes of phrases."""
    phrases = lambda line: F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), F.md5)
    node = lambda below, name, hashes: F.struct(F.md5(F.concat_ws(",", hashes)).alias("hash"), below.alias(name))
    leaves = F.transform(F.split(text, "\n\n", -1), lambda s: F.transform(F.split(s, "\n", -1), phrases))
    paragraphs = F.transform(leaves, lambda s: F.transform(s, lambda p: node(p, "phrases", p)))
    return F.transform(paragraphs, lambda s: node(s, "paragraphs", s["hash"]))


def root(tree: Column) -> Column:
    """The hash of a whole text, from its sections."""
    return F.md5(F.concat_ws(",", tree["hash"]))


def fingerprint(tree: Column) -> Column:
    """Root hash and tree as one string: ``root;section/paragraph.phrase.phrase/paragraph;section``..."""
    paragraph = lambda p: F.concat_ws(".", F.substring(p["hash"], 1, BRANCH_DIGITS),
                                      F.transform(p["phrases"], lambda x: F.substring(x, 1, PHRASE_DIGITS)))
    section = lambda s: F.concat_ws("/", F.substring(s["hash"], 1, BRANCH_DIGITS), F.transform(s["paragraphs"], paragraph))
    return F.concat_ws(";", root(tree), F.transform(tree, section))


def branches(print_: Column) -> Column:
    """The tree in a fingerprint, in the form of :func:`sections`."""
    rest = lambda parts: F.slice(parts, F.lit(2), F.size(parts))
    paragraph = lambda p: F.struct(F.get(p, F.lit(0)).alias("hash"), rest(p).alias("phrases"))
    section = lambda s: F.struct(F.get(s, F.lit(0)).alias("hash"),
                                 F.transform(rest(s), lambda p: paragraph(F.split(p, "[.]"))).alias("paragraphs"))
    return F.transform(rest(F.split(print_, ";")), lambda s: section(F.split(s, "/")))


def phrase_marks(print_: Column) -> Column:
    """The distinct phrases at the ends of a fingerprint's branches."""
    return F.array_distinct(F.regexp_extract_all(print_, F.lit(r"[.]([0-9a-f]+)"), F.lit(1)))


def likeness(print_a: Column, marks_a: Column, print_b: Column, marks_b: Column) -> Column:
    """1 for equal fingerprints, else the share of phrases that their branches have in common."""
    shared = F.size(F.array_intersect(marks_a, marks_b))
    return F.when(print_a == print_b, 1.0).otherwise(shared / F.greatest(F.lit(1), F.size(marks_a) + F.size(marks_b) - shared))


def edited_paragraphs(tree_a: Column, tree_b: Column) -> Column:
    """Where the second text differs: section and paragraph, from 0, of each place that changed or was added.

    Only sections whose hashes differ are looked into.
    """
    def of_section(section: Column, at: Column) -> Column:
        before = F.get(tree_a, at)
        places = F.transform(section["paragraphs"], lambda p, n: F.when(
            ~p["hash"].eqNullSafe(F.get(before["paragraphs"], n)["hash"]), F.struct(at.alias("section"), n.alias("paragraph"))))
        return F.when(section["hash"].eqNullSafe(before["hash"]), F.filter(places, lambda x: F.lit(False))).otherwise(
            F.filter(places, lambda x: x.isNotNull()))
    return F.flatten(F.transform(tree_b, of_section))


def _count_cuts(cuts: list[int], below: Callable[[Column], Column]) -> Column:
    """How many of the sorted cuts are below a value; looks through the last of each block, then through one block."""
    blocks = [cuts[x:x + CUT_BLOCK] for x in range(0, len(cuts), CUT_BLOCK)]
    longs = lambda values: F.array(*[F.lit(x) for x in values]).cast("array<bigint>")
    full = F.size(F.filter(longs([x[-1] for x in blocks]), below))
    return full * CUT_BLOCK + F.coalesce(F.size(F.filter(F.get(F.array(*map(longs, blocks)), full), below)), F.lit(0))


def range_number(cuts: list[int], key: Column, mark: Column) -> Column:
    """The range of a row in the order of key and mark, a 64-bit hash.

    A key that several cuts fall on is spread over as many ranges by its marks.
    """
    if not cuts:
        return F.lit(0).cast("long")
    lower, upto = _count_cuts(cuts, lambda x: x < key), _count_cuts(cuts, lambda x: x <= key)
    return lower + F.shiftright((F.shiftright(mark, 32) + F.lit(2**31)) * (upto - lower + 1), 32)


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and, as next_text, the text of the document with the next doc_id; the first follows the last.

    Documents are put in order within ranges of about RANGE_DOCUMENTS.  The
    ranges follow the distribution of ids, and rows that share an id, or have
    none, are spread over several by a hash of the text.  The first document of
    each range is also laid at the end of the range before it.
    """
    rows = documents.select("doc_id", whole_text().alias("text")).withColumns(
        {"key": F.coalesce("doc_id", F.lit(-2**63)), "mark": F.xxhash64("text")})
    parts = -(-documents.count() // RANGE_DOCUMENTS)
    shares = [x / parts for x in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("key", shares, max(10_000, 10 * parts))).first()[0] if shares else []
    rows = rows.withColumn("range", range_number(cuts or [], F.col("key"), F.col("mark")))
    firsts = rows.groupBy("range").agg(F.min_by(F.struct("doc_id", "text", "key", "mark"), F.struct("key", "mark")).alias("first"))
    order = Window.orderBy("range")
    before = (rows.select("range").distinct()
              .withColumn("before", F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy()))))
    ends = firsts.join(before, "range").select("first.*", F.col("before").alias("range"), F.lit(True).alias("end"))
    line = Window.partitionBy("range").orderBy("end", "key", "mark")
    both = rows.withColumn("end", F.lit(False)).unionByName(ends)
    return both.withColumn("next_text", F.lead("text").over(line)).filter(~F.col("end")).select("doc_id", "text", "next_text")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and a copy whose second half is replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: how like the text's fingerprint is to that of
    the edited copy and of the next document.  A null text is an empty one.
    Rows that repeat a doc_id follow one another, null ids come first.  A
    single document is followed by itself.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = (with_next_text(documents).withColumn("n_chars", F.char_length("text").cast("long"))
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                            F.substring("next_text", F.lit(1), half))))
    names = {"text": "own", "edited": "edit", "next_text": "next"}
    trees = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         *[sections(F.col(c)).alias(n) for c, n in names.items()])
    prints = trees.withColumns({n: fingerprint(F.col(n)) for n in names.values()})
    marked = prints.withColumns({f"{n}_marks": phrase_marks(F.col(n)) for n in names.values()})
    own = F.col("own"), F.col("own_marks")
    return marked.select("doc_id", "n_chars", "edited_sha256", F.col("own").alias("fingerprint"),
                         F.col("edit").alias("edited_fingerprint"),
                         likeness(*own, F.col("edit"), F.col("edit_marks")).alias("near_edited"),
                         likeness(*own, F.col("next"), F.col("next_marks")).alias("near_next"))
