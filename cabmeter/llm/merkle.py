"""Document fingerprints that are hash trees over paragraphs and sections, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, stored, with_fields

#: A paragraph ends with a line break or a sentence, at the latest after 64 characters.
PARAGRAPH_END = r"(?s)(?<=[\n.!?])|(?<=\G.{64})"
#: A section ends after a paragraph whose hash ends in 0 to 3, so a change moves no other section's borders.
SECTION_END = "(?<=[0-3] )"
SHOWN = 8  # hex digits of a paragraph's hash in the written fingerprint


def paragraphs_column(text: Column) -> Column:
    """Struct of ``paragraphs``: the hashes of a text's paragraphs in order; NULL counts as the empty text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda paragraph: paragraph != "")
    hashes = F.transform(parts, lambda p: F.lpad(F.lower(F.hex(F.xxhash64(p))), 16, "0"))
    return F.struct(hashes.alias("paragraphs"))


def root_column(paragraphs: Column) -> Column:
    """The tree's root: the hashes of a section's paragraphs make the section's hash, those of all sections the root."""
    sections = F.split(F.array_join(paragraphs, " "), SECTION_END)
    return F.sha2(F.array_join(F.transform(sections, lambda section: F.sha2(section, 256)), ""), 256)


def fingerprint_text(root: Column, paragraphs: Column) -> Column:
    """The tree as text: the root, a colon and the first digits of each paragraph's hash."""
    return F.concat(root, F.lit(":"), F.array_join(F.transform(paragraphs, lambda h: F.substring(h, 1, SHOWN)), ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct paragraphs that two trees have in common: 1 for equal texts, 0 for unrelated ones."""
    common = F.size(F.array_intersect(left, right))
    return F.when(left == right, F.lit(1.0)).otherwise(
        2 * common / (F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``left`` that ``right`` lacks: where the edits are."""
    changed = F.array_except(left, right)
    return F.filter(F.transform(left, lambda h, i: F.when(F.array_contains(changed, h), i)), lambda i: i.isNotNull())


def document_trees(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``root``, ``paragraphs`` and ``fingerprint`` to ``docs``.

    Equal texts have equal roots.  A NULL text is read as the empty one, which
    has no paragraphs.  Columns called like the added ones give way;
    repeated rows stay.
    """
    cut = with_fields(docs, paragraphs_column(column(text)), ["paragraphs"])
    rooted = cut.withColumn("root", root_column(F.col("paragraphs")))
    return rooted.withColumn("fingerprint", fingerprint_text(F.col("root"), F.col("paragraphs")))


def with_previous(rows: DataFrame, key: str) -> DataFrame:
    """Add ``previous``, the row before in rising order of the unique column ``key``; the first gets the last.

    Rows are dealt by ranges of the key and ordered within them; the ends of the
    ranges, one row for each, tie them together.  ``rows`` should be narrow.
    NULL keys are left out.
    """
    whole = F.struct(*[column(c) for c in rows.columns])
    ranged = rows.where(column(key).isNotNull()).repartitionByRange(column(key))
    ranged = stored(ranged.select(column(key).alias("key"), whole.alias("row"), F.spark_partition_id().alias("part")),
                    "ranges")
    ends = ranged.groupBy("part").agg(F.max_by("row", "key").alias("end"))
    ring = Window.orderBy("part")  # one row per range
    last = F.last("end").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("part", F.coalesce(F.lag("end").over(ring), last).alias("end"))
    before = F.lag("row").over(Window.partitionBy("part").orderBy("key"))
    linked = ranged.withColumn("before", before).join(ends, "part")
    return linked.select("row.*", F.coalesce("before", "end").alias("previous"))
