"""Line dedup: drop lines that equal an earlier line or differ from one by a single word.

The deletion neighbourhood of a line is every line that dropping one of its words leaves.
Two lines are one edit apart (a word replaced, added or dropped) exactly if they leave the
same words when the same place is dropped from both, or if dropping a word from one gives
the other. The neighbourhood is searched in two steps, so that unlike lines stay cheap:
first a quarter of the line is dropped at a time, then, only for lines that are equal in
all but one quarter, each word of that quarter. Variants are compared as hashes.

Everything is DataFrame operations. Copies of a line are merged before lines are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of fewer words are dropped only if they equal an earlier line.
MIN_WORDS = 5
#: Parts of a line that are dropped one at a time in the first step.
PARTS = 4
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def _words(line: Column) -> Column:
    return F.filter(F.split(line, SPACES), lambda w: w != "")


def _rounded(n: Column) -> Column:
    """n without its lower binary digits, so that few lines have a length and the next one rounded apart."""
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2(n)) - 3).cast("int"))
    return n - n % step


def _without_part(words: Column) -> Column:
    """For each part of a line: a hash of all other words, and the part's first place and length.

    Parts are laid out for the line's rounded length and for that of a line one word shorter;
    lines one edit apart have a layout in common, and the edit is in one part of it."""
    n = F.size(words)

    def part(length: Column, i: int) -> Column:
        before, after = F.floor(length * i / PARTS).cast("int"), length - F.floor(length * (i + 1) / PARTS).cast("int")
        rest = F.xxhash64(length, F.lit(i), F.slice(words, F.lit(1), before), F.slice(words, n - after + 1, after))
        return F.struct(rest.alias("rest"), before.alias("start"), (n - before - after).alias("length"))

    layouts = F.array_distinct(F.array(_rounded(n), _rounded(n - 1)))
    return F.when(n >= MIN_WORDS, F.flatten(F.transform(layouts, lambda length: F.array(*[part(length, i) for i in range(PARTS)]))))


def _numbered(docs: DataFrame) -> DataFrame:
    """docs with its columns renamed to c0, c1 and so on, so that no name clashes."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])


def _row_hash(docs: DataFrame) -> Column:
    """Tells rows of _numbered(docs) apart that share a doc_id. Maps have no hash of their own."""
    return F.xxhash64(*[F.to_json(F.struct(f"c{i}")) if "map<" in kind else F.col(f"c{i}") for i, (_, kind) in enumerate(docs.dtypes)])


def _join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """_numbered(docs) with what was found for each row (columns doc_id, row and others).

    The condition reads every column, so that all joins of a query share one shuffle of the texts."""
    doc_id = F.col(f"c{docs.columns.index('doc_id')}")
    return _numbered(docs).join(found.hint("merge"), (_row_hash(docs) == F.col("row")) & doc_id.eqNullSafe(F.col("doc_id")), how)


def _first_lines(docs: DataFrame) -> DataFrame:
    """doc_id, row, line (its number from 0) and parts of the first copy of every line with a word."""
    doc_id, text = (F.col(f"c{docs.columns.index(c)}") for c in ("doc_id", "text"))
    lines = _numbered(docs).select(doc_id.alias("doc_id"), _row_hash(docs).alias("row"), F.posexplode(F.split(text, "\n")).alias("line", "value"))
    lines = lines.filter(F.col("value").rlike(WORD)).select("doc_id", "row", "line", _words(F.col("value")).alias("words"))
    copies = lines.groupBy(F.xxhash64(F.lit("a"), "words").alias("a"), F.xxhash64(F.lit("b"), "words").alias("b"))
    return copies.agg(F.min(F.struct("doc_id", "row", "line", _without_part(F.col("words")).alias("parts"))).alias("first")).select("first.*")


def _one_edit_copies(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """doc_id, row and line of the given lines that are one edit from an earlier one of them."""
    same = Window.partitionBy("rest").orderBy("row", "line")
    alike = (
        lines.select("doc_id", "row", "line", F.explode("parts").alias("p")).select("doc_id", "row", "line", "p.*")
        .withColumn("met", F.lag("line").over(same).isNotNull() | F.lead("line").over(same).isNotNull()).filter("met")
        .groupBy("row", "doc_id").agg(F.collect_list(F.struct("line", "rest", "start", "length")).alias("parts"))
    )
    text = F.col(f"c{docs.columns.index('text')}")

    def with_words(p: Column) -> Column:
        words = F.slice(_words(F.get("lines", p["line"])), p["start"] + 1, p["length"])
        return F.struct(p["line"].alias("line"), p["rest"].alias("rest"), words.alias("words"))

    parts = _join_rows(docs, alike, "inner").select("doc_id", "row", "parts", F.split(text, "\n").alias("lines")).select("doc_id", "row", F.explode(F.transform("parts", with_words)).alias("p"))

    def variant(at: Column) -> Column:
        left = F.concat(F.slice("words", F.lit(1), at), F.slice("words", at + 2, F.size("words")))
        return F.struct(at.alias("at"), F.xxhash64("rest", left).alias("left"))

    whole = F.array(F.struct(F.lit(-1).alias("at"), F.xxhash64("rest", "words").alias("left")))
    shorter = F.when(F.size("words") > 0, F.transform(F.sequence(F.lit(0), F.size("words") - 1), variant)).otherwise(F.array())
    variants = parts.select("doc_id", "row", "p.*").select("doc_id", "row", "line", "rest", F.explode(F.concat(whole, shorter)).alias("v")).select("doc_id", "row", "line", "rest", "v.*")

    # a replaced word: both lines drop the same place; an added one: one line drops it, the other is whole
    place, equal = F.struct("doc_id", "row", "line"), Window.partitionBy("rest", "left")
    return (
        variants.withColumn("whole", F.min(F.when(F.col("at") < 0, place)).over(equal)).withColumn("short", F.min(F.when(F.col("at") >= 0, place)).over(equal))
        .withColumn("replaced", F.min(place).over(Window.partitionBy("rest", "left", "at")))
        .filter(F.when(F.col("at") < 0, F.col("short") < place).otherwise((F.col("replaced") < place) | F.coalesce(F.col("whole") < place, F.lit(False))))
        .select("doc_id", "row", "line")
    )


def _kept_lines(docs: DataFrame) -> DataFrame:
    """doc_id and row of each document that keeps lines with words, and for its lines, up to the last of these, whether it does."""
    first = _first_lines(docs)
    near = _one_edit_copies(docs, first)
    lines = first.select("doc_id", "row", "line", F.lit(False).alias("near")).union(near.select("doc_id", "row", "line", F.lit(True)))
    kept = lines.groupBy("row", "doc_id").agg(F.collect_set("line").alias("lines"), F.collect_set(F.when(F.col("near"), F.col("line"))).alias("near"))
    kept = kept.select("row", "doc_id", F.array_sort(F.array_except("lines", "near")).alias("lines"))

    def up_to(line: Column, i: Column) -> Column:
        gap = line - F.when(i > 0, F.get("lines", i - 1)).otherwise(-1) - 1
        return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

    return kept.select("row", "doc_id", F.flatten(F.transform("lines", up_to)).alias("keep"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs without lines that repeat an earlier line, exactly or but for one word.

    docs: doc_id (distinct), text and any other columns, which stay as they are. Lines end at
    line feeds and are compared as words, so white space does not count; each copy of a line
    goes but the first by doc_id and place, whether or not that one goes for its likeness to
    a still earlier line. Lines without words stay. Documents that lose all their words go;
    those without words before, null texts included, stay. Rows equal in all columns count as
    one document; rows that share only a doc_id, or have none, are compared in a fixed order."""
    text = docs.columns.index("text")
    before, keep = F.col(f"c{text}"), lambda line, i: F.coalesce(F.get("keep", i), F.lit(False)) | ~line.rlike(WORD)
    left = _join_rows(docs, _kept_lines(docs), "left").withColumn("left", F.array_join(F.filter(F.split(before, "\n"), keep), "\n"))
    left = left.filter(before.isNull() | F.col("left").rlike(WORD) | ~before.rlike(WORD))
    return left.select(*[F.col("left" if i == text else f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
