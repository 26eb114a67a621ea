"""Remove lines that repeat or nearly repeat a line of an earlier document.

Two lines are linked when at most two single-character edits turn one into the other, and all that links
reach is one group. The first line of a group stays: the one in the document with the smallest id, then
the one higher up. Lines under 24 characters (headings, brackets) are grouped with equal lines only, since
two edits could make any of them another. Blank lines always stay.

Links are found by a join on parts of lines. A line is split into three segments, one more than edits are
allowed, so that two linked lines have one segment in common. Each line is looked up by its own segments
and by those of its substrings that can be a segment of an equally long or shorter line. Only substrings
that two different lines share leave the scan, as hashes, and a banded bit-parallel edit distance confirms
the links. Lines that share a substring are compared in blocks of bounded size.
"""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bloom import matching
from tallyflow.llm.components import connected_components
from tallyflow.llm.storage import stored
from tallyflow.session import read_table

EDITS = 2
LEAST_CHARACTERS = 24
#: Lines of one side of a comparison that a task holds at once.
BLOCK = 256


def _common_start(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Common ends need no table. For what is between them, one integer holds a column of the distance table, cut to the band that such a distance can reach: a bit
    for each row says whether the distance grows, another whether it falls from the row above.
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > edits:
        return False
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    width = 2 * edits + 1
    band = (1 << width) - 1
    last = 1 << (distance + edits)
    rows = "\n" * edits + a + "\n" * width
    grows, falls = (band << edits) & band, 0
    for at, character in enumerate(b):
        same = 0
        for row in range(width):
            if rows[at + row] == character:
                same |= 1 << row
        level = ((((same & grows) + grows) ^ grows) | same | falls) & band
        distance += not level & last
        if distance > edits:
            return False
        right_grows, right_falls = falls | (band & ~(level | grows)), level & grows
        grows = right_falls | (band & ~((level >> 1) | right_grows))
        falls = (level >> 1) & right_grows
    return True


def _substring_keys(line: Column, edits: int) -> Column:
    """Hashes of the substrings by which a line meets others: first its own ``edits + 1`` segments, then
    what may be a segment of another line of the same length or up to ``edits`` shorter."""
    own, others = [], []
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for part in range(edits + 1):
            start = F.floor(length * part / (edits + 1)).cast("int")
            end = F.floor(length * (part + 1) / (edits + 1)).cast("int")
            # Edits before the segment move it, and those after it must make up for the rest.
            for shift in range(max(-part, shorter - edits + part), min(part, shorter + edits - part) + 1):
                key = F.xxhash64(F.lit(part), length, F.substring(line, start + shift + 1, end - start))
                (others if shorter or shift else own).append(key)
    return F.array(*own, *others)


def _linked_lines(edits: int):
    """Links within a block that connect all lines which links of the block connect."""
    def of_block(block: pa.Table) -> pa.Table:
        ids, lines, parts = (block.column(name).to_pylist() for name in ("line_id", "line", "part"))
        across = block.column("low")[0].as_py() != block.column("high")[0].as_py()
        group, links = list(range(len(ids))), []
        for a, b in combinations(range(len(ids)), 2):
            if group[a] != group[b] and not (across and parts[a] == parts[b]) and within_edits(lines[a], lines[b], edits):
                links.append((ids[a], ids[b]))
                group = [group[a] if other == group[b] else other for other in group]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return of_block


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(line_id, component) of those of the ``lines`` (line_id, line) that are linked with a different line."""
    keys = lines.select("line_id", "line", F.posexplode(_substring_keys(F.col("line"), edits)).alias("place", "key"))
    shared = stored(keys.groupBy("key").agg(
        F.min("line_id").alias("least"), F.max("line_id").alias("most"), F.min("place").alias("place"))
        .where((F.col("least") != F.col("most")) & (F.col("place") <= edits)).select("key"), "shared")
    members = stored(matching(keys, shared, ["key"])[0].join(shared, "key", "left_semi")
                     .groupBy("key", "line_id").agg(F.any_value("line").alias("line")), "members")

    sizes = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    placed = members.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("line_id"), F.col("parts")).cast("int"))
    blocks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "line_id", "line")
    links = stored(blocks.groupBy("key", "low", "high").applyInArrow(_linked_lines(edits), "a bigint, b bigint"), "links")
    return connected_components(links).select(F.col("id").alias("line_id"), "component")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits: int = EDITS,
                           least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """The rows of ``docs`` without repeated lines in their texts, as the struct ``row``, and ``n_removed``,
    the number of lines that went. Lines under ``least_characters`` go only if they equal an earlier line.

    Null texts stay null, and a text of which no line is left becomes empty. Rows without an id come last.
    Rows that are equal in id and text count as one document and get the same result. Lines are told apart
    by 64-bit hashes.
    """
    identity = F.xxhash64(F.col(id_column), F.col(text_column))
    parts = docs.select(F.col(id_column).alias("id"), identity.alias("doc"),
                        F.posexplode(F.split(F.col(text_column), "\n")).alias("at", "line"))
    parts = parts.where(F.col("line").rlike(r"[^\s\p{Z}]")).withColumn("line_id", F.xxhash64("line"))
    long = parts.where(F.length("line") >= least_characters)
    similar = stored(similar_lines(long.select("line_id", "line"), edits), "similar")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "doc", "at")
    places = stored(parts.select("line_id", order.alias("place")).join(similar, "line_id", "left")
                    .select(F.coalesce("component", "line_id").alias("team"), "place"), "places")
    firsts = stored(places.groupBy("team").agg(F.min("place").alias("first"), F.max("place").alias("final"))
                    .where("first <> final").select("team", "first"), "firsts")
    gone = stored(matching(places, firsts, ["team"])[0].join(firsts, "team").where("place <> first")
                  .groupBy(F.col("place.doc").alias("doc")).agg(F.collect_set("place.at").alias("gone")), "gone")

    rows = docs.select(F.struct("*").alias("row"), identity.alias("doc"))
    touched, whole = matching(rows, gone, ["doc"])
    # The lines go through a one-element array, so that a text is split once.
    kept = F.get(F.transform(F.array(F.split(F.col(f"row.{text_column}"), "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda at: F.get(lines, at)), "\n")), F.lit(0))
    text = F.when(F.col("gone").isNull(), F.col(f"row.{text_column}")).otherwise(kept)
    touched = touched.join(gone, "doc", "left").select(
        F.struct(*(text.alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns)).alias("row"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
    return touched.unionByName(whole.select("row", F.lit(0).alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it, and how many of its lines went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "n_removed", "row.text")
